"""SQL expressions for churn labels and predictions."""

from holdfast.functions.sql import literal
from holdfast.schemas import LABEL

CHURN_THRESHOLD = 0.5

IS_LABELLED = f"{LABEL} IN (0, 1)"

# Aggregate expression for the churn rate among labelled subscribers; null if there are none.
CHURN_RATE = f"avg(IF({IS_LABELLED}, {LABEL}, NULL))"

# Matches subscribers with no transactions as of the snapshot date.
HAS_NO_TRANSACTIONS = "total_transactions <= 0"


def predicts_churn(probability: str, threshold: float = CHURN_THRESHOLD) -> str:
    return f"({probability} > {literal(threshold)})"


def churn_decision(probability: str, threshold: float = CHURN_THRESHOLD) -> str:
    return f"IF({predicts_churn(probability, threshold)}, 'Churn', 'Stay')"
