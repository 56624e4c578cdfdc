"""Bin integers into labelled bands, such as 0-7, 8-30 and 31+."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit


@dataclass(frozen=True)
class Bands:
    """Bands with ascending lower bounds ``starts``. The first holds all values below the second."""

    starts: tuple[int, ...]
    suffix: str = ""

    def index(self, value: Column) -> Column:
        """Return the zero-based index of a value's band, usable as a sort key."""
        return sum(((value >= start).cast("int") for start in self.starts[1:]), lit(0))

    def label_at(self, index: Column) -> Column:
        """Return the label of the band at ``index``."""
        ranges = zip(self.starts, (start - 1 for start in self.starts[1:]))
        labels = [f"{low}" if low == high else f"{low}-{high}" for low, high in ranges]
        labels.append(f"{self.starts[-1]}+")
        return get(lit([label + self.suffix for label in labels]), index)

    def label(self, value: Column) -> Column:
        """Return the label of a value's band."""
        return self.label_at(self.index(value))
