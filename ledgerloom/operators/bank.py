"""Bank statements held against the books of their bank journal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import money_sum
from .core import accounts_of_types, ledger_lines, on_accounts

ENTRY = ["company_id", "journal_id", "move_id"]


def bank_entries(move_lines: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """What each posted entry of a bank journal moves on the company's cash accounts, up to ``as_of``."""
    columns = [*ENTRY, "account_id", "date", "debit", "credit"]
    lines = ledger_lines(move_lines, columns, date_to=as_of, where=F.col("journal_type") == "bank")
    lines = on_accounts(lines, accounts_of_types(accounts, ["asset_cash"]))
    return lines.groupBy(*ENTRY).agg(F.min("date").alias("date"), money_sum("balance").alias("amount"))


def bank_reconciliation(statement_lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Balance of the bank and of the books per bank journal, and what makes up the difference: lines
    only the bank has, entries only the books have, and other amounts on matched ones. A statement
    line matches the entry that it names; several may name one entry."""
    bank = statement_lines.groupBy(*ENTRY).agg(F.sum("amount").alias("bank"))
    both = bank.join(entries.select(*ENTRY, F.col("amount").alias("books")), ENTRY, "full_outer")
    only_bank, only_books = F.col("books").isNull(), F.col("bank").isNull()
    return both.groupBy("company_id", "journal_id").agg(
        money_sum("bank").alias("bank_balance"),
        money_sum("books").alias("book_balance"),
        money_sum(F.when(only_bank, F.col("bank"))).alias("only_bank"),
        money_sum(F.when(only_books, F.col("books"))).alias("only_books"),
        money_sum(F.col("bank") - F.col("books")).alias("difference"),
    )


def unmatched_bank_items(statement_lines: DataFrame, entries: DataFrame) -> DataFrame:
    """The statement lines without an entry and the entries without a statement line, by ``side``."""
    columns = ["side", "company_id", "journal_id", "item_id", "date", "amount"]
    bank = statement_lines.join(entries, ENTRY, "left_anti").withColumns({"side": F.lit("bank"), "item_id": F.col("id")})
    books = entries.join(statement_lines, ENTRY, "left_anti").withColumns({"side": F.lit("books"), "item_id": F.col("move_id")})
    return bank.select(*columns).unionByName(books.select(*columns))
