"""Column expressions for per-row market rules (all JVM-side, no Python UDFs)."""

from stashflow.functions.prices import asking_price, price_status, currency_of, amount_of
from stashflow.functions.names import clean_name
from stashflow.functions.messages import purchase_message, message_key
from stashflow.functions.moments import merge_moments, std_of, moments_struct

__all__ = [
    "asking_price", "price_status", "currency_of", "amount_of", "clean_name",
    "purchase_message", "message_key",
    "merge_moments", "std_of", "moments_struct",
]
