"""Defaults and bounds for numeric report arguments. Out-of-range values are clamped rather than rejected."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit


@dataclass(frozen=True)
class Limit:
    default: int
    maximum: int
    minimum: int = 1

    def settle(self, value: int | None) -> int:
        return (
            self.default
            if value is None
            else min(max(value, self.minimum), self.maximum)
        )

    def settle_column(self, column_name: str) -> Column:
        value = coalesce(column_name, lit(self.default))
        return least(greatest(value, lit(self.minimum)), lit(self.maximum))


HISTORY_MONTHS = Limit(default=6, maximum=24)
CUSTOMER_ROWS = Limit(default=20, maximum=100)
PRODUCT_ROWS = Limit(default=20, maximum=50)
