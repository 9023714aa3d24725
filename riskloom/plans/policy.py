"""Default reporting dates and lending policy rules. Jobs also accept these as arguments."""

from datetime import date

# Default reporting date.
AS_OF = date(2025, 7, 31)

# Scores and applications before these dates form the model development samples.
SCORE_DEVELOPMENT_END = date(2024, 1, 1)
APPLICATION_DEVELOPMENT_END = date(2024, 7, 1)

# The collection score is trained on earlier periods and evaluated from this period onwards.
HOLDOUT_START_PERIOD = 202501

# A loan is in default at or above this many days past due.
DEFAULT_DPD = 90

MORTGAGE = "HIPOTECARIO"

SEED = 42
