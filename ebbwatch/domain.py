"""Business constants and column groups for the source tables."""

from datetime import date

# Snapshot date: tenure is measured up to this date, and price rows after it count as late.
AS_OF = date(2016, 1, 1)

# Default seed for all pseudo-random operations.
SEED = 42

# Scores above this threshold predict churn.
DECISION_THRESHOLD = 0.5

# Retention offer discount, as a fraction of the bill.
DISCOUNT = 0.2

# Account columns that hold category codes.
CATEGORICAL_COLUMNS = ("activity_code", "sales_channel", "signup_offer")

# Account columns that hold energy consumption, which must be non-negative.
CONSUMPTION_COLUMNS = ("cons_12m", "cons_gas_12m", "cons_last_month", "imp_cons")

# All numeric attributes of an account.
MEASURE_COLUMNS = (
    *CONSUMPTION_COLUMNS,
    "net_margin",
    "gross_margin",
    "forecast_kwh",
    "forecast_bill",
    "meter_rent",
    "power_kw",
    "vat_rate",
    "n_products",
    "n_renewals",
)

# Boolean account columns encoded as 't' or 'f'.
FLAG_COLUMNS = ("has_gas",)

# Columns whose names contain any of these substrings are excluded from the features.
UNUSED_COLUMN_SUBSTRINGS = ("date", "campaign_disc_ele")

# String columns expected to contain dates.
DATE_COLUMNS = ("date_activ", "date_end", "price_date")

# Price columns used to derive level and volatility features.
PRICE_COLUMNS = ("price_p1_var", "price_p2_var")
