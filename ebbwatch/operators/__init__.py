"""Reusable operators that transform DataFrames or fit small sets of parameters from them."""
