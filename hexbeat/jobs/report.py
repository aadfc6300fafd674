"""End-to-end report job: build localized map, chart and summary data from landed CSV releases and shapefiles.

Under the output folder, the ``incidents`` and ``zones`` stores hold the ingested and quarantined input, and ``report``
holds the published artifacts: ``map``, ``changes``, ``series``, ``shares`` and ``summary``, partitioned by language.
``report/current.json`` always points to the files of the last successful run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.functions.positions import SERVICE_AREA, Bounds
from hexbeat.jobs import exports, ingest
from hexbeat.operators import payloads
from hexbeat.operators.changes import PeriodComparison, filter_significant_changes
from hexbeat.operators.counting import filter_categorised, pre_aggregate, incident_count
from hexbeat.operators.features import build_change_features, build_zone_features
from hexbeat.operators.labels import translate_labels
from hexbeat.operators.zones import assign_zones
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import run_concurrently
from hexbeat.spatial.index import ShapeIndex
from hexbeat.storage.versions import get_published_path, publishing
from hexbeat.vocabulary import Vocabulary

FACT_KEY = ["lang", "measure", "label", "item"]
CORRECTIONS_SCHEMA = "lang string, measure string, label string, item string, change string, value_before double, value_after double"


class Layers:
    """Lazily ingest landed layers into a report's store and index them. Layers that land afterwards are ignored."""

    def __init__(self, spark: SparkSession, layers_dir: str, output_dir: str) -> None:
        self._spark = spark
        self._layers_dir = layers_dir
        self._store_dir = f"{output_dir}/zones"

    @cached_property
    def zones(self) -> DataFrame:
        return ingest.ingest_layers(
            self._spark, self._layers_dir, self._store_dir
        ).read(ingest.ZONES)

    @cached_property
    def index(self) -> ShapeIndex:
        return ShapeIndex(self.zones)


def run_report(
    spark: SparkSession,
    downloads_dir: str,
    layers_dir: str,
    vocabulary: Vocabulary,
    output_dir: str,
    bounds: Bounds = SERVICE_AREA,
    layers: Layers | None = None,
) -> str:
    """Ingest the landed files, publish the report, and return the path of the published version.

    If no new layer has landed, runs on the same folders can reuse ``layers`` to decode and index them only once.
    """
    layers = layers or Layers(spark, layers_dir, output_dir)
    records, zones = refresh_stores(
        spark, downloads_dir, layers_dir, output_dir, layers
    )
    return publish_report(
        ingest.as_incidents(records),
        zones,
        vocabulary,
        f"{output_dir}/report",
        bounds,
        layers,
    )


def refresh_stores(
    spark: SparkSession,
    downloads_dir: str,
    layers_dir: str,
    output_dir: str,
    layers: Layers | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Refresh the incident and zone stores, and return the current records and zones."""
    layers = layers or Layers(spark, layers_dir, output_dir)
    releases, zones = run_concurrently(
        spark,
        lambda: ingest.refresh_releases(
            spark, downloads_dir, f"{output_dir}/incidents"
        ),
        lambda: layers.zones,
    )
    return releases.read(ingest.CURRENT_RECORDS), zones


def publish_report(
    incidents: DataFrame,
    zones: DataFrame,
    vocabulary: Vocabulary,
    report_dir: str,
    bounds: Bounds = SERVICE_AREA,
    layers: Layers | None = None,
) -> str:
    """Publish all artifacts in all languages as one version. Both maps share a single spatial join.

    The charts and comparison periods share a single daily aggregation. If ``layers`` is given, its spatial index is
    reused, so ``zones`` must come from the same ``layers``.
    """
    spark = incidents.sparkSession
    flagged_incidents = incidents.withColumn("located", bounds.holds().eqNullSafe(True))
    index, daily_counts = run_concurrently(
        spark,
        lambda: layers.index if layers else ShapeIndex(zones),
        lambda: pre_aggregate(
            flagged_incidents,
            "category",
            "event_date",
            "shift",
            "located",
            keep_first="seq",
        ),
    )
    comparison = PeriodComparison.latest(daily_counts.filter("located"), bounds=None)
    periods = {
        "n": None,
        "n_current": comparison.current.holds(),
        "n_prior": comparison.prior.holds(),
    }
    grouped = filter_categorised(assign_zones(incidents, index, bounds)).groupBy(
        "zone_id", "category"
    )
    counts = materialize(
        grouped.agg(
            *[
                incident_count(incidents, cond).alias(name)
                for name, cond in periods.items()
            ]
        )
    )

    def write_artifact(documents: DataFrame, name: str) -> None:
        exports.write_text(documents.select("lang", "text"), f"{folder}/{name}")

    with publishing(spark, report_dir) as folder:
        run_concurrently(
            spark,
            lambda: write_artifacts(
                daily_counts, counts, zones, vocabulary, write_artifact
            ),
            lambda: write_artifact(
                build_change_features(
                    _localized_change_flags(counts, vocabulary), zones
                ),
                "changes",
            ),
        )
    return folder


def write_artifacts[Written](
    daily_counts: DataFrame,
    counts: DataFrame,
    zones: DataFrame,
    vocabulary: Vocabulary,
    write_fn: Callable[[DataFrame, str], Written],
    by: Sequence[str] = (),
) -> list[Written]:
    """Build the count map, charts and summary, call ``write_fn(df, name)`` for each, and return the results.

    Each DataFrame has the ``by`` columns, ``lang`` and one line of ``text`` per row. The map also has ``zone_id``.
    """
    builders = {
        "map": lambda: build_zone_features(
            counts, zones, vocabulary, by, keep=["zone_id"]
        ),
        "series": lambda: payloads.build_series_payload(
            daily_counts, vocabulary, by=by
        ),
        "shares": lambda: payloads.build_share_payload(daily_counts, vocabulary, by),
        "summary": lambda: payloads.build_summary_payload(
            daily_counts, counts, zones, vocabulary, by
        ),
    }

    def build_and_write(name: str) -> Written:
        return write_fn(builders[name](), name)

    return run_concurrently(
        daily_counts.sparkSession,
        *[partial(build_and_write, name) for name in builders],
    )


def _localized_change_flags(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return significant changes per language, zone and label. Categories that share a label are summed together."""
    labelled = translate_labels(
        counts.filter("n_current > 0 OR n_prior > 0"), vocabulary
    )
    grouped = labelled.groupBy(
        "lang", "zone_id", F.col("category_label").alias("category")
    )
    return filter_significant_changes(
        grouped.agg(
            F.sum("n_current").alias("n_current"), F.sum("n_prior").alias("n_prior")
        )
    )


def read_site(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the currently published map counts, left-joined to the change map, and add each language's latest date."""
    folder = get_published_path(spark, report_dir)
    changes = exports.read_change_map(spark, f"{folder}/changes").withColumnRenamed(
        "category", "label"
    )
    summaries = exports.read_summary_documents(spark, f"{folder}/summary")
    dates = summaries.agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "latest_date")))
    ).scalar()
    counts = exports.read_zone_map(spark, f"{folder}/map").drop("n_vertices")
    return counts.join(changes, ["lang", "feature_id", "label"], "left").withColumn(
        "latest_date", dates[F.col("lang")]
    )


def changed_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two reports and return the ``added``, ``removed`` and ``changed`` facts in ``CORRECTIONS_SCHEMA``."""
    combined = before.withColumn("later", F.lit(False)).unionByName(
        after.withColumn("later", F.lit(True))
    )
    diff = combined.groupBy(*FACT_KEY).agg(
        F.expr(
            "CASE WHEN every(later) THEN 'added' WHEN some(later) THEN 'changed' ELSE 'removed' END AS change"
        ),
        F.expr("max(value) FILTER (WHERE NOT later) AS value_before"),
        F.expr("max(value) FILTER (WHERE later) AS value_after"),
    )
    return diff.filter(
        "change != 'changed' OR value_before IS DISTINCT FROM value_after"
    )


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all count map, chart and summary metrics as ``lang``, ``measure``, ``label``, ``item`` and ``value``."""
    return artifact_facts(spark, lambda name: f"{folder}/{name}")


def artifact_facts(
    spark: SparkSession, locate: Callable[[str], exports.Source], by: Sequence[str] = ()
) -> DataFrame:
    """Read facts as in ``read_facts`` for each ``by`` group. ``locate`` resolves an artifact name to its source."""
    zone_map = exports.read_zone_map(spark, locate("map"), by)
    graphs, series = (
        read(spark, locate("series"), by=by)
        for read in (exports.read_graphs, exports.read_series)
    )
    shares = exports.read_shares(spark, locate("shares"), by)
    summary, entries = (
        read(spark, locate("summary"), by)
        for read in (exports.read_summary_documents, exports.read_summary)
    )

    def unpivot(df: DataFrame, **measures: tuple[str, str, str]) -> DataFrame:
        """Unpivot all measures in a single scan. Each measure is a tuple of (label, item, value) SQL expressions."""
        rows = [
            f"'{name}', {label}, {item}, double({value})"
            for name, (label, item, value) in measures.items()
        ]
        return df.selectExpr(
            *by,
            "lang",
            f"stack({len(rows)}, {', '.join(rows)}) AS (measure, label, item, value)",
        )

    facts = [
        unpivot(zone_map, zone_count=("label", "feature_id", "n")),
        unpivot(series, month_count=("title", "month_end", "n")),
        unpivot(
            graphs,
            average_week=("title", "''", "averageWeek"),
            average_month=("title", "''", "averageMonth"),
        ),
        unpivot(shares, shift_share=("title", "shift_label", "share")),
        unpivot(
            entries,
            mean_per_hex=("label", "category", "mean_per_hex"),
            list_pos=("label", "category", "list_pos"),
        ),
        unpivot(
            summary,
            max=("''", "''", "max"),
            min=("''", "''", "min"),
            latest_date=("''", "latest_date", "NULL"),
        ),
    ]
    return reduce(DataFrame.unionByName, facts)
