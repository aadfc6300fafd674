"""Reference data for categories and shifts: display order and localised labels."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Day, evening and night, as spelled in the source data.
SHIFTS = ("jour", "soir", "nuit")


class VocabularyEntry(NamedTuple):
    kind: str
    term: str
    lang: str
    label: str
    display_pos: int


class Vocabulary:
    """Lookup of ``category`` and ``shift`` terms. A term is the raw value found in the data."""

    def __init__(self, entries: Iterable[tuple[str, str, str, str, int]]) -> None:
        self._entries = sorted(
            (VocabularyEntry(*entry) for entry in entries),
            key=lambda entry: (entry.display_pos, entry),
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Vocabulary:
        """Collect the vocabulary to the driver. It is hand-edited configuration and does not grow with the data."""
        return cls(df.select(*VocabularyEntry._fields).collect())

    @property
    def languages(self) -> list[str]:
        return sorted({entry.lang for entry in self._entries})

    def terms(self, kind: str = "category") -> list[str]:
        """Return the distinct terms of the given kind in display order."""
        return list(
            dict.fromkeys(entry.term for entry in self._entries if entry.kind == kind)
        )

    def labels(self, kind: str, lang: str) -> dict[str, str]:
        """Return the term-to-label mapping for one language, in display order."""
        return {
            entry.term: entry.label
            for entry in self._entries
            if (entry.kind, entry.lang) == (kind, lang)
        }

    def each_language(self) -> Column:
        """Return a column that explodes each row into one row per language."""
        return F.explode(F.lit(self.languages))

    def label(self, kind: str, term: Column, lang: Column) -> Column:
        """Look up a term's label in the row's language, falling back to the term itself."""
        label_exprs = [
            F.when(
                lang == lang_code,
                F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))[
                    term
                ],
            )
            for lang_code in self.languages
            if (labels := self.labels(kind, lang_code))
        ]
        return F.coalesce(*label_exprs, term)

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return the configured categories as a DataFrame of ``category`` and ``display_pos``."""
        positions_df = spark.range(1, numPartitions=1).select(
            F.posexplode(F.lit(self.terms()))
        )
        return positions_df.select(
            F.col("col").alias("category"), (F.col("pos") + 1).alias("display_pos")
        )
