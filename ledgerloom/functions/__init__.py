"""Column helpers shared by the operators. All are built-in Spark expressions."""

from .money import money, round_money, money_sum, signed_balance
from .dates import clamped_chain_array, is_leap_year
from .text import join_nonblank, clean_email, email_address

__all__ = [
    "money",
    "round_money",
    "money_sum",
    "signed_balance",
    "clamped_chain_array",
    "is_leap_year",
    "join_nonblank",
    "clean_email",
    "email_address",
]
