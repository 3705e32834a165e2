"""Threshold labels, such as grade categories and risk bands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LabelScale:
    """Maps a value to the label of the first matching comparison, or to the last label if none matches."""

    comparisons: tuple[str, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.comparisons) + 1:
            raise ValueError(
                "A scale needs one label per comparison and one for all other values."
            )

    def relabelled(self, *labels: str) -> LabelScale:
        """Return a scale with the same thresholds and new labels, such as translations."""
        return LabelScale(self.comparisons, labels)

    def with_labels(self, labels_csv: str | None) -> LabelScale:
        """Relabel the scale from a comma-separated CLI argument, or return it unchanged if that is empty or None."""
        return (
            self.relabelled(*map(str.strip, labels_csv.split(",")))
            if labels_csv
            else self
        )

    def label(self, value: str) -> Column:
        """Return the label for the SQL expression ``value``."""
        cases = [
            F.when(F.expr(f"{value} {cond}"), label)
            for cond, label in zip(self.comparisons, self.labels)
        ]
        return F.coalesce(*cases, F.lit(self.labels[-1]))
