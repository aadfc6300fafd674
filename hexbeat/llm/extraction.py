"""Extract article text from web pages using per-host wrapper induction.

A wrapper identifies which text is site template, which slots hold links, and where the page-specific content is.
Pages are pre-aggregated map-side, so only one expression per host, layout and task is shuffled. If a host's wrapper
reaches the size limit, each of its layouts gets an additional wrapper, with slot statistics from all the host's pages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.llm.markup import BOILERPLATE_MARKER, contains_main_content, parse_page
from hexbeat.llm.wrappers import TEXT_LABEL, SlotIndex, Term, hash_literal
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import limit_arrow_batch_size, register_pickle_by_value

register_pickle_by_value(__name__)

# A host's layouts are merged in two stages: within this many hash buckets (the ``lot`` column), then across them.
LOTS_PER_HOST = 64
LAYOUTS_IN_MEMORY = 500
# A wrapper stops growing at this size. All its host's slots, in the wrapper or not, are then aggregated cluster-wide.
MAX_WRAPPER_TERMS = 2000
# Pages needed before a line common to all of them counts as template. More are needed if nearby lines vary.
MIN_TEMPLATE_PAGES, MIN_PAGES_AMONG_PROSE = 3, 8
# If less than this fraction of the text varies, the pages are duplicates of one article, not instances of a template.
MIN_VARYING_SHARE = 0.2
# Link density above which a slot is navigation, and fraction of the content above which a container is the article.
MAX_LINK_SHARE, ARTICLE_SHARE = 0.7, 0.6

_TAG = re.compile(r"[\w-]+")
_PROSE_TAGS = frozenset("blockquote dl h1 h2 h3 h4 h5 h6 ol p pre ul".split())


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or overwrite ``text``, the article extracted from each page's full ``html``, with one line per block.

    ``wrappers`` is the output of ``infer_wrappers`` and is inferred from ``pages`` by default. A page whose host has no
    wrapper is processed on its own. Null or empty HTML yields empty text, and null or malformed URLs count as one host.
    All rows are preserved, and a site that only repeats one article keeps that article. Empty input yields no rows.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_udf(html: pa.Array, stored: pa.Array) -> pa.Array:
        parsed = {
            serialized: Term.loads(serialized)
            for serialized in stored.drop_null().unique().to_pylist()
        }
        rows = zip(html.to_pylist(), stored.to_pylist())
        return pa.array(
            [
                extract_article_text(page or "", parsed.get(wrapper))
                for page, wrapper in rows
            ],
            pa.string(),
        )

    wrappers = materialize(infer_wrappers(pages) if wrappers is None else wrappers)
    host_pages_df = pages.select(F.struct("*").alias("page"), _url_host())
    matched_df = _join_layout_wrappers(
        host_pages_df, wrappers.filter("layout IS NOT NULL")
    )
    joined_df = lookup_join(
        matched_df, wrappers.filter("layout IS NULL").drop("layout"), ["host"], "left"
    )
    passthrough_cols = [
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() != "text"
    ]
    return joined_df.select(
        *passthrough_cols,
        extract_udf("page.html", F.coalesce("own", "wrapper")).alias("text"),
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return ``host``, ``layout`` and ``wrapper`` (a serialized ``Term``), independent of input partitioning.

    Each host has one wrapper with a null layout, which generalises its pages. If that wrapper reaches the size limit,
    each of the host's layouts also gets its own, whose slot counts and literals are aggregated over the whole host.
    """
    limit_arrow_batch_size(pages.sparkSession)
    schema = "host string, lot long, layout long, wrapper string, is_full boolean"
    partial_df = layouts_df = materialize(
        pages.select(_url_host(), "html").mapInArrow(_merge_by_layout, schema)
    )
    for _ in range(2):
        sorted_df = partial_df.repartition("host", "lot").sortWithinPartitions(
            "host", "lot", "layout"
        )
        partial_df = sorted_df.mapInArrow(_merge_by_bucket, schema)
    merged_df = materialize(partial_df)
    hosts_df = merged_df.select(
        "host", F.lit(None).cast("long").alias("layout"), "wrapper"
    )
    capped_df = merged_df.filter("is_full").select(
        "host", F.col("wrapper").alias("shared")
    )
    return (
        hosts_df
        if capped_df.isEmpty()
        else hosts_df.unionByName(
            _build_layout_wrappers(lookup_join(layouts_df, capped_df, ["host"]))
        )
    )


def extract_article_text(html: str, wrapper: Term | None) -> str:
    tree, lines = parse_page(html)
    page = Term.of(tree)
    _remove_boilerplate(page, sum(len(line.text) for line in lines))
    if wrapper:
        page.learn_from(wrapper)

    slots = _text_slots(page)
    varying_chars = sum(
        _mean_non_link_chars(slot)
        for slot in slots
        if 2 * _template_chars(slot) < _mean_non_link_chars(slot)
    )
    only_duplicates = varying_chars < MIN_VARYING_SHARE * sum(
        map(_mean_non_link_chars, slots)
    )
    for slot in slots:
        if only_duplicates or not _template_chars(slot):
            slot.literals = set()

    body_slots = [
        slot
        for slot in _text_slots(_find_article(page))
        if slot.link_chars <= MAX_LINK_SHARE * slot.chars
    ]
    headline_slots = [
        slot
        for term in page.walk()
        if _tag_name(term) == "h1"
        for slot in _text_slots(term)
    ]
    line_indices = {
        idx
        for slot in body_slots + headline_slots
        for idx in slot.lines
        if not slot.literals or hash_literal(lines[idx].text) not in slot.literals
    }
    return "\n".join(lines[idx].text for idx in sorted(line_indices))


def _url_host() -> Column:
    return F.coalesce(
        F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit("")
    ).alias("host")


def _layout_hash(page: Term) -> int:
    return xxhash.xxh3_64_intdigest(str(page).encode()) >> 1


def _is_at_term_limit(wrapper: Term) -> bool:
    return sum(1 for _ in wrapper.walk()) >= MAX_WRAPPER_TERMS


def _join_layout_wrappers(host_pages_df: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add ``own``, the wrapper for the page's layout, or null. Only pages of hosts with layout wrappers are parsed."""
    if wrappers.isEmpty():
        return host_pages_df.withColumn("own", F.lit(None).cast("string"))

    @F.arrow_udf("long")
    def layout_hash_udf(html: pa.Array) -> pa.Array:
        hashes = [
            _layout_hash(Term.of(parse_page(page)[0])) if page else None
            for page in html.to_pylist()
        ]
        return pa.array(hashes, pa.int64())

    flagged_df = lookup_join(
        host_pages_df,
        wrappers.select("host", F.lit(True).alias("is_full")).distinct(),
        ["host"],
        "left",
    )
    keyed_df = flagged_df.select(
        "page",
        "host",
        layout_hash_udf(F.when(F.col("is_full"), F.col("page.html"))).alias("layout"),
    )
    return lookup_join(
        keyed_df,
        wrappers.withColumnRenamed("wrapper", "own"),
        ["host", "layout"],
        "left",
    )


def _build_layout_wrappers(layouts_df: DataFrame) -> DataFrame:
    """Key each layout's slots by position in the host's ``shared`` wrapper, and apply the host-wide slot statistics."""

    @F.arrow_udf(
        "array<struct<place: long, pages: long, chars: long, link_chars: long, literals: array<long>>>"
    )
    def locate_slots_udf(stored: pa.Array, host_wrappers: pa.Array) -> pa.Array:
        encoded = host_wrappers.dictionary_encode()
        rows = []
        slot_indexes = [
            SlotIndex(Term.loads(serialized))
            for serialized in encoded.dictionary.to_pylist()
        ]
        for serialized, idx in zip(stored.to_pylist(), encoded.indices.to_pylist()):
            located = slot_indexes[idx].of_texts(Term.loads(serialized))
            rows.append(
                [
                    (pos, slot.pages, slot.chars, slot.link_chars, [*slot.literals])
                    for slot, pos in located
                ]
            )
        int_fields = [
            (name, pa.int64()) for name in ("place", "pages", "chars", "link_chars")
        ]
        return pa.array(
            rows, pa.list_(pa.struct([*int_fields, ("literals", pa.list_(pa.int64()))]))
        )

    @F.arrow_udf("string")
    def apply_evidence_udf(stored: pa.Array, evidence: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_apply_slot_evidence, stored.to_pylist(), evidence.to_pylist())),
            pa.string(),
        )

    keys = ["host", "layout"]
    slots_df = materialize(
        layouts_df.select(
            *keys, "wrapper", locate_slots_udf("wrapper", "shared").alias("slots")
        )
    )
    candidate = F.struct("wrapper", F.col("slots.place").alias("places"))
    deduped_df = slots_df.groupBy(*keys).agg(F.min(candidate).alias("copy"))
    positions_df = deduped_df.select(
        *keys, F.posexplode("copy.places").alias("number", "place")
    )
    evidence_df = lookup_join(
        positions_df,
        _aggregate_slot_evidence(slots_df.select("host", F.inline("slots"))),
        ["host", "place"],
    )
    grouped_df = evidence_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("number", "evidence"))).alias("slots")
    )
    return deduped_df.join(grouped_df, keys).select(
        *keys, apply_evidence_udf("copy.wrapper", "slots.evidence").alias("wrapper")
    )


def _aggregate_slot_evidence(slots: DataFrame) -> DataFrame:
    """Return JSON ``evidence`` per host and position: the summed slot counts and the literals common to all slots."""
    sums = {name: F.sum(name).alias(name) for name in ("pages", "chars", "link_chars")}
    totals_df = slots.groupBy("host", "place").agg(*sums.values())
    literals_df = (
        slots.withColumn("literal", F.explode("literals"))
        .groupBy("host", "place", "literal")
        .agg(sums["pages"])
    )
    common_literals = totals_df.join(
        literals_df, ["host", "place", "pages"], "left"
    ).groupBy(*totals_df.columns)
    evidence_df = common_literals.agg(F.collect_list("literal").alias("literals"))
    return evidence_df.select(
        "host", "place", F.to_json(F.struct(*sums, "literals")).alias("evidence")
    )


def _apply_slot_evidence(stored: str, evidence: list[str]) -> str:
    """Replace the per-task slot statistics of a serialized layout with the host-wide ``evidence``."""
    layout = Term.loads(stored)
    for term in layout.walk():
        term.pages = 1
    for slot, stats in zip(_text_slots(layout), map(json.loads, evidence), strict=True):
        slot.pages, slot.chars, slot.link_chars = (
            stats["pages"],
            stats["chars"],
            stats["link_chars"],
        )
        slot.literals = set(stats["literals"])
    return layout.dumps()


def _merge_by_layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge pages that have the same host and layout. The result does not depend on row order."""
    merged: dict[tuple[str, int, int], Term] = {}
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = Term.of(parse_page(html or "")[0])
            layout = _layout_hash(page)
            if (
                existing := merged.setdefault(
                    (host, layout % LOTS_PER_HOST, layout), page
                )
            ) is not page:
                existing.absorb(page)
        if len(merged) > LAYOUTS_IN_MEMORY:
            yield from _flush_merged(merged)
    yield from _flush_merged(merged)


def _merge_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each bucket's sorted layouts in order. Each result is emitted as a layout of bucket 0 for the next pass."""
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    merged: dict[tuple[str, int, int], Term] = {}
    for (host, bucket, _), group in groupby(rows, itemgetter(0, 1, 2)):
        terms = (Term.loads(stored) for *_, stored, _ in group)
        layout = next(terms)
        for term in terms:
            layout.absorb(term)
        if wrapper := merged.get((host, 0, bucket)):
            wrapper.absorb(layout, grow=not _is_at_term_limit(wrapper))
        else:
            if len(merged) > LAYOUTS_IN_MEMORY:
                yield from _flush_merged(merged)
            merged[host, 0, bucket] = layout
    yield from _flush_merged(merged)


def _flush_merged(merged: dict[tuple[str, int, int], Term]) -> Iterator[pa.RecordBatch]:
    if rows := [
        (*key, term.dumps(), _is_at_term_limit(term)) for key, term in merged.items()
    ]:
        merged.clear()
        yield pa.record_batch(
            list(map(list, zip(*rows))), ["host", "lot", "layout", "wrapper", "is_full"]
        )


def _tag_name(term: Term) -> str:
    return tag_match[0] if term.parts and (tag_match := _TAG.match(term.label)) else ""


def _text_slots(term: Term) -> list[Term]:
    return [node for node in term.walk() if node.label == TEXT_LABEL]


def _mean_non_link_chars(slot: Term) -> float:
    """Return the slot's mean number of non-link characters per page."""
    return (slot.chars - slot.link_chars) / slot.pages


def _template_chars(slot: Term) -> int:
    """Return the character count of the slot's literals, or 0 if too few pages share them."""
    min_pages = (
        MIN_TEMPLATE_PAGES
        if slot.chars == slot.pages * slot.literal_chars
        else MIN_PAGES_AMONG_PROSE
    )
    return slot.literal_chars if slot.pages >= min_pages else 0


def _non_template_chars(term: Term) -> float:
    return sum(
        max(_mean_non_link_chars(slot) - _template_chars(slot), 0)
        for slot in _text_slots(term)
    )


def _contains_tag(term: Term, *tags: str) -> bool:
    return any(_tag_name(node) in tags for node in term.walk())


def _remove_boilerplate(term: Term, page_chars: int) -> None:
    """Remove subtrees marked as boilerplate, unless they contain ``main``, or the headline and its text."""

    def wraps_content(child: Term) -> bool:
        return contains_main_content(
            set(map(_tag_name, child.walk())),
            sum(node.chars for node in child.walk()),
            page_chars,
        )

    term.parts = [
        child
        for child in term.parts
        if not child.label.startswith(BOILERPLATE_MARKER) or wraps_content(child)
    ]
    for child in term.parts:
        _remove_boilerplate(child, page_chars)


def _find_article(page: Term) -> Term:
    """Return the subtree that contains the article.

    Start from the best plausible ``article`` or ``main`` element, falling back to the whole page. Then descend while
    one child container holds most of the non-template text and has no sibling paragraph.
    """
    candidates = [
        (
            _contains_tag(term, "h1"),
            _tag_name(term) == "article",
            _non_template_chars(term),
            term,
        )
        for term in page.walk()
        if _tag_name(term) in ("article", "main")
    ]
    plausible = [
        entry
        for entry in candidates
        if entry[0] or entry[2] > (1 - ARTICLE_SHARE) * _non_template_chars(page)
    ]
    node = max(plausible, key=itemgetter(0, 1, 2))[-1] if plausible else page
    while node.parts and _tag_name(node) != "article":
        weights = list(map(_non_template_chars, node.parts))
        largest_child = node.parts[weights.index(max(weights))]
        child_tags = {
            _tag_name(child) for child, weight in zip(node.parts, weights) if weight
        }
        is_body = (
            _tag_name(node) == "main"
            or "p" in child_tags
            or "h1" in child_tags
            and node is not page
        )
        if (
            is_body
            and _tag_name(largest_child) != "article"
            or _tag_name(largest_child) in {"", *_PROSE_TAGS}
        ):
            break
        if max(weights) <= ARTICLE_SHARE * sum(weights):
            break
        node = largest_child
    return node
