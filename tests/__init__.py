import os

# The matrices in the tests are small, and NumPy's threads would only compete with Spark's.
os.environ.setdefault("OMP_NUM_THREADS", "1")
