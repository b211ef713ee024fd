"""Fraud detection rules, expressed as column conditions over enriched transactions.

Comparisons with null evaluate to null, and a null condition does not flag a transaction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from fraudmart.functions.times import start_of_day, seconds_interval, transaction_day
from fraudmart.functions.values import all_of, first_match
from fraudmart.schemas import REJECT, SUCCESS

# Values of event_type, in order of priority.
BAD_PASSPORT = "1"
EXPIRED_CONTRACT = "2"
CITY_CHANGE = "3"
AMOUNT_GUESSING = "4"


@dataclass(frozen=True, eq=False)
class Rules:
    """Configurable set of fraud rules.

    Attributes:
        city_seconds: transactions in different cities are flagged if less than this far apart.
        guessing_seconds: maximum duration of a sequence of rejected transactions.
        rejects: number of rejects with decreasing amounts that must precede a success.
        time_whole_chain: whether the success must also fall within ``guessing_seconds``.
        blacklist_from_entry: whether a passport is blacklisted only from its ``entry_dt`` onward.
        extra: additional ``(event_type, condition)`` pairs, evaluated after the built-in rules.
    """

    city_seconds: int = 3600
    guessing_seconds: int = 1200
    rejects: int = 3
    time_whole_chain: bool = False
    blacklist_from_entry: bool = False
    extra: Sequence[tuple[str, Column]] = ()

    def __post_init__(self) -> None:
        if self.rejects < 1 or min(self.city_seconds, self.guessing_seconds) < 0:
            raise ValueError(
                "rules need at least one reject and time limits of zero or more"
            )

    def expired_passport(self) -> Column:
        """Flag transactions made after the start of the ``passport_valid_to`` date."""
        return col("trans_date") > start_of_day(col("passport_valid_to"))

    def blacklisted(self, known_by: Column | None = None) -> Column:
        """Flag blacklisted passports, optionally using only blacklists delivered by ``known_by``."""
        is_listed = (
            isnotnull("listed_dt") if known_by is None else col("listed_dt") <= known_by
        )
        if self.blacklist_from_entry:
            return is_listed & (col("entry_dt") <= transaction_day())
        return is_listed

    def expired_contract(self) -> Column:
        """Flag transactions on an expired contract. The ``valid_to`` date is inclusive."""
        return col("valid_to") < transaction_day()

    def city_change(self) -> Column:
        """Flag transactions followed on the same card by one in another city within the time limit."""
        in_window = col("next_trans_date") - col("trans_date") < seconds_interval(
            self.city_seconds
        )
        return (col("terminal_city") != col("next_city")) & in_window

    def amount_guessing(self) -> Column:
        """Flag a success that directly follows rapid rejects, with strictly decreasing amounts."""
        lags = range(self.rejects, 0, -1)
        amounts = [*(col(f"lag_amt_{n}") for n in lags), col("amt")]
        window_end = col("trans_date" if self.time_whole_chain else "lag_time_1")
        return all_of(
            [
                col("oper_result") == SUCCESS,
                *(col(f"lag_oper_res_{n}") == REJECT for n in lags),
                *(earlier > later for earlier, later in pairwise(amounts)),
                window_end - col(f"lag_time_{self.rejects}")
                <= seconds_interval(self.guessing_seconds),
            ]
        )

    def document_rules(
        self, known_by: Column | None = None
    ) -> list[tuple[str, Column]]:
        """Return the rules that depend only on the transaction and its cardholder."""
        return [
            (BAD_PASSPORT, self.expired_passport() | self.blacklisted(known_by)),
            (EXPIRED_CONTRACT, self.expired_contract()),
        ]

    def sequence_rules(self) -> list[tuple[str, Column]]:
        """Return the rules that depend on adjacent transactions on the same card."""
        return [
            (CITY_CHANGE, self.city_change()),
            (AMOUNT_GUESSING, self.amount_guessing()),
        ]

    def event_type(self, known_by: Column | None = None) -> Column:
        """Return the code of the first matching rule, or null if none matches."""
        return first_match(
            [*self.document_rules(known_by), *self.sequence_rules(), *self.extra]
        )


DEFAULT_RULES = Rules()
