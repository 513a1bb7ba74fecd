"""Extract the main text of web pages using wrappers induced from other pages on the same host.

Each page is aligned with its host's most common layout, and Spark counts how often each text occurs in each slot.
Text repeated on nearly all pages is boilerplate. The subtree with the most variable text, especially shortly after
a variable headline, is the main content. Tags and class names only weight that choice, so they cannot exclude an
article on their own. Only hashes and lengths are shuffled, with partial aggregation, so the counting tolerates
any amount of host skew.

Layouts are collapsed only for alignment. Each copy of a collapsed slot is counted, scored and classified
separately, and is identified by a ``(slot, copy)`` pair called its position, or place.

The host-level wrapper row holds only common positions, so it stays the size of a few average pages even when some
pages are very wide. Each rare position has its own row, which is joined only to pages with text in that position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from cohortflow.llm.page_trees import (
    DECLARED,
    HEADING_TAGS,
    HINTED,
    PROSE_TAGS,
    TextBlock,
    LayoutPosition,
    Tree,
    is_boilerplate_caption,
    parse,
    tree_of,
    expand_layout,
)
from cohortflow.llm.texts import map_batches, slice_batches, text_or_empty
from cohortflow.llm.tree_matching import align
from cohortflow.operators.joins import broadcast_if_small, match
from cohortflow.session import ScratchDir, materialize

_SLICE_BYTES = 8 << 20
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_MENU_LINK_SHARE = 0.7
_CUE_WEIGHT = 5
_MIN_MATCH_RATIO = 0.7
_VERSION_OVERLAP = 0.8
_MAX_EXTRA_TEXT_SHARE = 0.25
# In characters: the text length at which a container reaches half the maximum length score, and the distance
# from a headline at which the proximity bonus is halved.
_HALF_VOLUME, _HALF_PULL = 1500, 300
_LIST_AND_TABLE_TAGS = ("ul", "ol", "dl", "table")
_CONTAINER_TAGS = ("div", "section", "article")
_ARTICLE_TAGS = PROSE_TAGS | {
    "section",
    "table",
    "thead",
    "tbody",
    "tfoot",
    "tr",
    "td",
    "th",
}
_BOILERPLATE_COLUMNS = ("constants", "rotating")
_WRAPPER_COLUMNS = ("template", "content", *_BOILERPLATE_COLUMNS, "rare_slots")
_PLACE_FIELDS = {"slot": pa.int32(), "copy": pa.string()}
_TEXT_STRUCT = pa.struct(
    {
        **_PLACE_FIELDS,
        "hash": pa.int64(),
        "characters": pa.int64(),
        "opens_slot": pa.bool_(),
    }
)
_OUTLINE_SCHEMA = pa.schema(
    {"host": pa.string(), "layout": pa.string(), "texts": pa.list_(_TEXT_STRUCT)}
)
_PAGE_FIELDS = {"page_id": pa.int64(), "url": pa.string(), "host": pa.string()}
# A page that still needs boilerplate rules for its ``wanted`` positions has null text and retains its html.
_RESULT_FIELDS = {
    "text": pa.string(),
    "wrapped": pa.bool_(),
    "wanted": pa.list_(pa.struct(_PLACE_FIELDS)),
    "html": pa.string(),
}
_EXTRACTION_SCHEMA = pa.schema(_PAGE_FIELDS | _RESULT_FIELDS)


@dataclass(frozen=True)
class InductionThresholds:
    """Thresholds for detecting boilerplate and rare positions.

    A text is boilerplate if it occurs in the same slot on at least ``min_pages`` pages, and on at least
    ``min_share`` of the pages that populate that slot. A container whose texts recur on at least ``min_pages``
    pages on average is rotating boilerplate.

    A position is rare if less than ``common_share`` of the host's pages populate it. Its texts are classified as
    usual, but rare copies of a slot are ignored when choosing the host's content position.
    """

    min_pages: int = 3
    min_share: float = 0.8
    common_share: float = 0.1


def induce_wrappers(
    pages: DataFrame, thresholds: InductionThresholds = InductionThresholds()
) -> DataFrame:
    """Learn an extraction wrapper for each ``host``.

    The host-level row holds the ``template`` layout, ``content`` position, ``constants`` (position and hash) and
    ``rotating`` positions. Boilerplate rules for a rare position go in a separate row keyed by ``slot`` and ``copy``,
    and the host-level row lists those slots in ``rare_slots``. All pages with a host are used, after deduplication.
    """

    @arrow_udf("struct<slot: int, copy: string>")
    def find_content_positions(templates: pa.Array, amounts: pa.Array) -> pa.Array:
        return pa.array(
            map(_find_content_place, templates.to_pylist(), amounts.to_pylist()),
            pa.struct(_PLACE_FIELDS),
        )

    pages_with_host = _with_host(pages).where(isnotnull("host")).select("host", "html")
    with ScratchDir(pages.sparkSession, "wrappers") as scratch:
        outlines = scratch.table(
            map_batches(pages_with_host, _outline_batches, _OUTLINE_SCHEMA).distinct()
        )
        layouts = outlines.groupBy("host", "layout").count()
        most_common_layout = F.max(struct("count", F.length("layout"), "layout"))[
            "layout"
        ]
        page_count = F.sum("count").alias("size")
        templates = scratch.table(
            layouts.groupBy("host").agg(
                most_common_layout.alias("template"), page_count
            )
        )
        # Use map_batches because Spark would evaluate a UDF a second time for the filter on its result.
        alignments = map_batches(
            match(layouts, templates, ["host"]),
            _align_layout_batches,
            "host string, layout string, to array<int>",
        )

        aligned_texts = match(outlines, alignments, ["host", "layout"]).select(
            "host", "to", inline("texts")
        )
        aligned_texts = aligned_texts.withColumn("slot", col("to")[col("slot")]).where(
            "slot >= 0"
        )
        text_stats = aligned_texts.groupBy("host", *_PLACE_FIELDS, "hash").agg(
            count("*").alias("pages"),
            F.max("characters").alias("characters"),
            count_if("opens_slot").alias("opens"),
        )
        classified_slots = match(
            _classify_slots(scratch.table(text_stats), thresholds),
            templates.drop("template"),
            ["host"],
        )
        positions = scratch.table(
            classified_slots.withColumn(
                "is_rare", col("filled") < thresholds.common_share * col("size")
            )
        )
        host_wrappers = (
            _aggregate_by_host(positions)
            .join(templates, "host")
            .withColumn("content", find_content_positions("template", "amounts"))
        )
        rare_rules = positions.where(col("is_rare") & _has_boilerplate()).select(
            "host", *_PLACE_FIELDS, *_BOILERPLATE_COLUMNS
        )
        return materialize(
            host_wrappers.select("host", *_WRAPPER_COLUMNS).unionByName(
                rare_rules, allowMissingColumns=True
            ),
            "wrappers",
        )


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and ``wrapped`` (whether a wrapper matched) for each row.

    The text is the content slot's blocks joined by single spaces, excluding template text, boilerplate elements
    and menus. If the host is null, has no wrapper, or the layout does not match the wrapper, extraction falls back
    to single-page heuristics. Null or empty ``html`` yields empty text, and long pages are not truncated.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    entry_count = size("constants") + size("rotating") + size("rare_slots")
    host_wrappers = wrappers.where(isnull("slot")).select("host", *_WRAPPER_COLUMNS)
    rare_rules = wrappers.where(isnotnull("slot"))
    host_wrappers = broadcast_if_small(
        host_wrappers, 2 * octet_length("template") + 56 * entry_count + 128
    )
    extracted = map_batches(
        _with_host(pages).join(host_wrappers, "host", "left"),
        _extract_batches,
        _EXTRACTION_SCHEMA,
    )
    if not rare_rules.isEmpty():
        first_pass = materialize(
            extracted.withColumn("row", monotonically_increasing_id()), "main-text"
        )
        enriched_pages = _join_rare_boilerplate(
            first_pass.where(isnull("text")), host_wrappers, rare_rules
        )
        extracted = (
            first_pass.where(isnotnull("text"))
            .drop("row")
            .union(map_batches(enriched_pages, _extract_batches, _EXTRACTION_SCHEMA))
        )
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "wrapped",
    )


def _join_rare_boilerplate(
    pending_pages: DataFrame, host_wrappers: DataFrame, rare_rules: DataFrame
) -> DataFrame:
    """Join each pending page to its host's wrapper and add the boilerplate rules for the page's rare positions."""
    requested_positions = pending_pages.select("row", "host", inline("wanted"))
    matched_rules = match(
        requested_positions,
        rare_rules.select("host", *_PLACE_FIELDS, *_BOILERPLATE_COLUMNS),
        ["host", *_PLACE_FIELDS],
        "inner",
    )
    page_rules = matched_rules.groupBy("row").agg(
        *(
            flatten(collect_list(name)).alias(f"own_{name}")
            for name in _BOILERPLATE_COLUMNS
        )
    )
    pages = (
        pending_pages.select("row", *_PAGE_FIELDS, "html")
        .join(host_wrappers, "host")
        .join(page_rules, "row", "left")
    )
    merged_rules = {
        name: coalesce(concat(name, f"own_{name}"), name)
        for name in _BOILERPLATE_COLUMNS
    }
    return pages.withColumns(
        {**merged_rules, "rare_slots": lit(None).cast("array<int>")}
    ).select(*_PAGE_FIELDS, "html", *_WRAPPER_COLUMNS)


def _with_host(pages: DataFrame) -> DataFrame:
    host = nullif(
        regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1), lit("")
    ).alias("host")
    return pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        host,
        text_or_empty("html"),
    )


def _hash_block(block: TextBlock) -> int:
    return xxh3_64_intdigest(block.text.encode()) >> 1


def _outline_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES, "html"):
        outlines = []
        for host, page in zip(
            batch["host"].to_pylist(), map(parse, batch["html"].to_pylist())
        ):
            texts, seen_slots = {}, set()
            for block in page.blocks:
                key = (*page.places[block.slot], _hash_block(block))
                texts.setdefault(
                    key, (len(block.text) - block.linked, block.slot not in seen_slots)
                )
                seen_slots.add(block.slot)
            if texts:
                outlines.append(
                    {
                        "host": host,
                        "layout": page.layout,
                        "texts": [key + texts[key] for key in texts],
                    }
                )
        yield pa.RecordBatch.from_pylist(outlines, _OUTLINE_SCHEMA)


def _align_layout_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES, "layout"):
        alignments = map(
            align, batch["layout"].to_pylist(), batch["template"].to_pylist()
        )
        yield batch.select(["host", "layout"]).append_column(
            "to", pa.array(alignments, pa.list_(pa.int32()))
        )


def _classify_slots(
    text_stats: DataFrame, thresholds: InductionThresholds
) -> DataFrame:
    """Return each position's boilerplate rules, if any, and its ``characters`` summed over distinct texts."""
    position_keys = ["host", *_PLACE_FIELDS]
    slot_stats = text_stats.groupBy(*position_keys).agg(
        F.sum("characters").alias("characters"),
        F.sum("opens").alias("filled"),
        count("*").alias("variants"),
    )
    recurring_texts = match(
        text_stats.where(col("pages") >= thresholds.min_pages),
        slot_stats.drop("characters"),
        position_keys,
    )
    grouped_constants = recurring_texts.where(
        col("pages") >= thresholds.min_share * col("filled")
    ).groupBy(*position_keys)
    classified_slots = slot_stats.join(
        grouped_constants.agg(
            collect_list(struct(*_PLACE_FIELDS, "hash")).alias("constants")
        ),
        position_keys,
        "left",
    )
    is_rotating = col("filled") >= thresholds.min_pages * col("variants")
    return classified_slots.withColumn(
        "rotating", when(is_rotating, array(struct(*_PLACE_FIELDS)))
    )


def _has_boilerplate() -> Column:
    return isnotnull("constants") | isnotnull("rotating")


def _aggregate_by_host(positions: DataFrame) -> DataFrame:
    """Collect each host's text statistics (``amounts``), rules for common positions, and slots with rules for rare ones."""
    is_rare = col("is_rare")
    position_stats = struct(
        *_PLACE_FIELDS, "characters", "filled", isnotnull("rotating").alias("recurs")
    )
    return positions.groupBy("host").agg(
        collect_list(when(~is_rare | (col("copy") == ""), position_stats)).alias(
            "amounts"
        ),
        *(
            sort_array(flatten(collect_list(when(~is_rare, col(name))))).alias(name)
            for name in _BOILERPLATE_COLUMNS
        ),
        sort_array(collect_set(when(is_rare & _has_boilerplate(), col("slot")))).alias(
            "rare_slots"
        ),
    )


def _find_content_place(template: str, amounts: list[dict]) -> LayoutPosition:
    """Find a host's content position from the average amount of distinct text per page at each position."""
    stats_by_position = {(stats["slot"], stats["copy"]): stats for stats in amounts}
    tree, positions = expand_layout(template, stats_by_position)
    page_count = max((stats["filled"] for stats in amounts), default=1)
    avg_char_counts = {
        slot: stats["characters"] / page_count
        for slot, stats in enumerate(map(stats_by_position.get, positions))
        if stats and not (stats["recurs"] and tree.tags[slot] in HEADING_TAGS)
    }
    return positions[_find_content_slot(tree, avg_char_counts)]


def _score_containers(tree: Tree, char_counts: Mapping[int, float]) -> Counter:
    """Score each container by how likely its own paragraphs are to be the article.

    The length score saturates, so length alone cannot outweigh an article that follows its headline. The score is
    boosted inside an ``article`` or ``main``, and penalised inside an element with a boilerplate-like name unless that
    also contains the page's headline. Declared boilerplate is scored only next to a headline or inside an article.
    """
    containers = tree.nearest(
        lambda slot: tree.tags[slot] not in PROSE_TAGS
        or tree.labels[slot].endswith(DECLARED)
    )
    nearest_article = tree.nearest(lambda slot: tree.tags[slot] in ("article", "main"))
    nearest_boilerplate = tree.nearest(
        lambda slot: tree.labels[slot].endswith((DECLARED, HINTED))
    )
    nearest_declared = tree.nearest(lambda slot: tree.labels[slot].endswith(DECLARED))
    heading_slots = [
        slot
        for slot in sorted(char_counts)
        if char_counts[slot] and tree.tags[slot] in ("h1", "h2")
    ]
    headlines = [
        slot for slot in heading_slots if tree.tags[slot] == "h1"
    ] or heading_slots
    headline_path = set(
        tree.lineage(
            min(headlines, key=lambda slot: bool(nearest_boilerplate[slot]), default=0)
        )
    )

    text_lengths = Counter()
    headline_proximity = {}
    chars_since_headline = {}
    is_headline = set(headlines).__contains__
    for slot, n_chars in sorted(char_counts.items()):
        # A headline is scoped to its nearest declared boilerplate element, or to the enclosing scope of a nested header.
        scope = nearest_declared[slot]
        if is_headline(slot):
            is_nested_header = tree.tags[scope] == "header" and tree.parents[scope]
            chars_since_headline[
                nearest_declared[tree.parents[scope]] if is_nested_header else scope
            ] = 0
        if tree.tags[slot] in HEADING_TAGS:
            text_lengths[containers[slot]] += n_chars / _CUE_WEIGHT
            continue
        text_lengths[containers[slot]] += n_chars
        if scope in chars_since_headline:
            headline_proximity.setdefault(
                containers[slot],
                _HALF_PULL / (_HALF_PULL + chars_since_headline[scope]),
            )
            chars_since_headline[scope] += n_chars

    scores = Counter()
    for slot, length in text_lengths.items():
        if (
            slot in headline_proximity
            or nearest_article[slot] >= nearest_declared[slot]
        ):
            markup_weight = _CUE_WEIGHT ** (
                bool(nearest_article[slot])
                - (nearest_boilerplate[slot] not in headline_path)
            )
            scores[slot] = (
                markup_weight
                * (1 + (_CUE_WEIGHT - 1) * headline_proximity.get(slot, 0))
                * length
                / (length + _HALF_VOLUME)
            )
    return scores


def _find_boilerplate_slots(tree: Tree, content_slot: int) -> set[int]:
    """Return the slots in boilerplate elements that do not contain ``content_slot``, except headings of nested headers.

    A name that only hints at boilerplate is not enough: the element must also be a form, or a div with no heading.
    """
    heading_counts = tree.totals(
        {slot: 1 for slot, tag in enumerate(tree.tags) if tag in HEADING_TAGS}
    )
    boilerplate_roots = {
        slot
        for slot, (label, tag) in enumerate(zip(tree.labels, tree.tags))
        if label.endswith(DECLARED)
        or label.endswith(HINTED)
        and (tag == "form" or tag == "div" and not heading_counts[slot])
    }.difference(tree.lineage(content_slot))
    nested_headers = {
        slot
        for slot in boilerplate_roots
        if tree.tags[slot] == "header" and tree.parents[slot]
    }
    nav_headers = {
        slot
        for slot in nested_headers
        if any(tree.tags[child] == "nav" for child in tree.children[slot])
    }
    return tree.below(boilerplate_roots - nested_headers | nav_headers) | {
        slot for slot in tree.below(nested_headers) if not heading_counts[slot]
    }


def _find_content_slot(tree: Tree, char_counts: Mapping[int, int]) -> int:
    """Find the highest-scoring container and expand it to the enclosing article."""
    scores = _score_containers(tree, char_counts)
    best_slot = max(sorted(scores), key=scores.get, default=0)
    articles = [
        slot for slot in tree.lineage(best_slot) if tree.tags[slot] == "article"
    ]
    if articles:
        return articles[0]
    boilerplate_slots = _find_boilerplate_slots(tree, best_slot)
    return _expand_to_article(
        tree,
        {
            slot: n_chars
            for slot, n_chars in char_counts.items()
            if slot not in boilerplate_slots
        },
        best_slot,
    )


def _expand_to_article(
    tree: Tree, char_counts: Mapping[int, int], content_slot: int
) -> int:
    """Walk up the tree while each ancestor adds mostly a headline, direct paragraphs or sections with the same label."""
    headline_chars = tree.totals(
        {
            slot: n_chars
            for slot, n_chars in char_counts.items()
            if tree.tags[slot] == "h1"
        }
    )
    prose_chars = tree.totals(
        {
            slot: n_chars
            for slot, n_chars in char_counts.items()
            if tree.tags[slot] not in HEADING_TAGS
        }
    )

    for slot, parent in pairwise(tree.lineage(content_slot)[:-1]):
        is_complete = headline_chars[content_slot] and tree.tags[slot] != "section"
        is_generic_container = (
            tree.labels[slot] in ("td", "tr")
            or tree.labels[slot] == "div"
            and tree.children[slot]
        )
        siblings = [
            sibling
            for sibling in tree.children[parent]
            if sibling != slot and prose_chars[sibling]
        ]
        containers = [
            sibling for sibling in siblings if tree.tags[sibling] not in PROSE_TAGS
        ]
        same_label_chars = sum(
            prose_chars[sibling]
            for sibling in containers
            if tree.labels[sibling] == tree.labels[slot] and not is_generic_container
        )
        if (
            is_complete
            or sum(prose_chars[sibling] for sibling in containers) - same_label_chars
            > _MAX_EXTRA_TEXT_SHARE * same_label_chars
        ):
            break
        if siblings or headline_chars[parent]:
            content_slot = parent
    return content_slot


def _extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES, "html"):
        pages = batch["html"].to_pylist()
        wrappers = (
            wrapper.as_py()
            for wrapper in batch.select(_WRAPPER_COLUMNS).to_struct_array()
        )
        texts, wrapper_matched, requested_positions = zip(
            *map(_extract_page_text, pages, wrappers)
        )
        pending_html = [
            html if positions else None
            for html, positions in zip(pages, requested_positions)
        ]
        yield pa.record_batch(
            [
                *batch.select(list(_PAGE_FIELDS)).columns,
                texts,
                wrapper_matched,
                requested_positions,
                pending_html,
            ],
            _EXTRACTION_SCHEMA,
        )


def _match_content_slot(
    layout: str, alignment: list[int], positions: list[LayoutPosition], wrapper: dict
) -> int | None:
    """Return the page's slot at the wrapper's content position, or None unless most of the surrounding layout aligns too."""
    slot, copy = (
        (wrapper["content"]["slot"], wrapper["content"]["copy"])
        if wrapper["content"]
        else (0, "")
    )
    if not slot or (slot, copy) not in positions:
        return None
    template = tree_of(wrapper["template"])
    root = alignment.index(slot)
    outer_alignment = (
        alignment[: root + 1] + alignment[tree_of(layout).subtree(root).stop :]
    )
    template_outer_count = len(template.labels) - len(template.subtree(slot)) + 1
    matched_count = len(outer_alignment) - outer_alignment.count(-1)
    return (
        positions.index((slot, copy))
        if 2 * matched_count
        >= _MIN_MATCH_RATIO * (len(outer_alignment) + template_outer_count)
        else None
    )


def _find_longest_sibling(
    tree: Tree, char_counts: Mapping[int, int], slot: int
) -> int | None:
    """Return the highest-scoring of ``slot`` and its same-label siblings, which alignment cannot distinguish.

    Return None if they all score zero, unless ``slot`` is an ``article``.
    """
    scores = _score_containers(tree, char_counts)
    siblings = [
        child
        for child in tree.children[tree.parents[slot]]
        if tree.labels[child] == tree.labels[slot]
    ]
    score, _, best_slot = max(
        (max(scores[node] for node in tree.subtree(sibling)), sibling == slot, sibling)
        for sibling in siblings
    )
    return best_slot if score or tree.tags[slot] == "article" else None


def _get_content_slot_range(
    tree: Tree, char_counts: Mapping[int, int], root: int
) -> range:
    """Return the content's slot range. If its headline is a preceding sibling, start there to include the lead paragraph."""
    content_slots = tree.subtree(root)
    headlines = [
        slot
        for slot in tree.children[tree.parents[root]]
        if tree.tags[slot] == "h1" and slot in char_counts
    ]
    starts_with_heading = (
        tree.tags[next((slot for slot in char_counts if slot in content_slots), root)]
        in HEADING_TAGS
    )
    return range(
        max(
            (slot for slot in headlines if slot < root and not starts_with_heading),
            default=root,
        ),
        content_slots.stop,
    )


def _find_preceding_headline(
    tree: Tree, blocks: list[TextBlock], content_slots: range
) -> list[TextBlock]:
    """Return the last headline before the content and its sibling paragraphs, unless the content starts with a heading."""
    start_idx = next(
        (idx for idx, block in enumerate(blocks) if block.slot in content_slots), 0
    )
    tags = [tree.tags[block.slot] for block in blocks[:start_idx]]
    headline_indices = [
        idx
        for idx, tag in enumerate(tags)
        if tag == "h1" or tag == "h2" and idx == start_idx - 1
    ]
    if not headline_indices or tree.tags[blocks[start_idx].slot] in HEADING_TAGS:
        return []
    container = tree.parents[blocks[headline_indices[-1]].slot]
    candidates = blocks[headline_indices[-1] : start_idx]
    return [
        block
        for block in candidates
        if tree.tags[block.slot] in PROSE_TAGS and tree.parents[block.slot] == container
    ]


def _find_embedded_boilerplate(
    tree: Tree,
    char_counts: Mapping[int, int],
    blocks: list[TextBlock],
    content_slots: range,
) -> set[int]:
    """Return the slots of containers within the content that are not part of the article, regardless of their names.

    A container qualifies if it has a boilerplate caption, or comes before or after an article whose paragraphs are
    directly in the body. After the last paragraph, it also qualifies if it is a comment (it has a byline or is its
    own ``article``), or has only a heading, links and such comments.
    """
    containers = {
        slot
        for slot in content_slots[1:]
        if tree.tags[slot] in _CONTAINER_TAGS or tree.tags[slot] == "li"
    }
    scores = _score_containers(tree, char_counts) if containers else {}
    main_slot = max(
        sorted(slot for slot in scores if slot in content_slots),
        key=scores.get,
        default=None,
    )
    if main_slot is None:
        return set()
    paragraph_slots = {
        main_slot,
        *(slot for slot in tree.children[main_slot] if tree.tags[slot] in PROSE_TAGS),
    }
    paragraph_indices = [
        idx for idx, block in enumerate(blocks) if block.slot in paragraph_slots
    ] or [len(blocks)]
    start_idx_by_slot = {
        block.slot: idx for idx, block in reversed(list(enumerate(blocks)))
    }
    text_slot_counts = tree.totals(dict.fromkeys(start_idx_by_slot, 1))
    main_path = set(tree.lineage(main_slot))
    subtree_chars = tree.totals(char_counts)
    slots_with_prose = {
        slot
        for slot in start_idx_by_slot
        if tree.tags[slot] not in HEADING_TAGS and char_counts.get(slot)
    }

    def is_boilerplate(container: int) -> bool:
        first_block = blocks[idx := start_idx_by_slot[container]]
        has_caption = container in (first_block.slot, tree.parents[first_block.slot])
        continues_article = (
            tree.tags[container] == "li"
            or tree.labels[container] == tree.labels[main_slot]
            and text_slot_counts[container] > 1
        )
        if (
            has_caption
            and is_boilerplate_caption(first_block.text)
            and not continues_article
        ):
            return True
        if main_slot == tree.parents[container] == 0 and tree.tags[container] == "div":
            return not paragraph_indices[0] < idx < paragraph_indices[-1]
        has_byline = (
            has_caption
            and tree.tags[first_block.slot] in _CONTAINER_TAGS
            and 2 * len(first_block.text) < subtree_chars[container]
        )
        is_comment = has_byline or tree.tags[container] == "article"
        lacks_prose = container not in slots_with_prose
        return idx > paragraph_indices[-1] and (
            is_comment
            and tree.parents[container] not in main_path
            or lacks_prose
            and not continues_article
        )

    # Traverse bottom-up so each container's first block and remaining prose are known before it is classified.
    boilerplate_roots = []
    for slot in filter(text_slot_counts.__getitem__, reversed(content_slots)):
        parent = tree.parents[slot]
        if slot in containers and slot not in main_path and is_boilerplate(slot):
            boilerplate_roots.append(slot)
        elif slot in slots_with_prose:
            slots_with_prose.add(parent)
        start_idx_by_slot[parent] = min(
            start_idx_by_slot[slot], start_idx_by_slot.get(parent, len(blocks))
        )
    return tree.below(boilerplate_roots)


def _extract_page_text(
    html: str, wrapper: dict
) -> tuple[str | None, bool, list[LayoutPosition]]:
    """Return the page's text, whether the wrapper matched, and any positions whose boilerplate rules are still needed.

    The text is None if there are rules to look up first.
    """
    tree, layout, page_positions, blocks = parse(html)
    alignment = (
        align(layout, wrapper["template"])
        if wrapper["template"]
        else [-1] * len(tree.labels)
    )
    positions = [(alignment[slot], copy) for slot, copy in page_positions]
    rare_slots = set(wrapper["rare_slots"] or ())
    if requested_positions := {
        positions[block.slot]
        for block in blocks
        if positions[block.slot][0] in rare_slots
    }:
        return None, False, sorted(requested_positions)
    constants = {
        (constant["slot"], constant["copy"], constant["hash"])
        for constant in wrapper["constants"] or ()
    }
    rotating = {
        (position["slot"], position["copy"]) for position in wrapper["rotating"] or ()
    }
    variable_blocks = [
        block
        for block in blocks
        if (*positions[block.slot], _hash_block(block)) not in constants
    ]
    non_link_chars = Counter()
    for block in variable_blocks or blocks:
        non_link_chars[block.slot] += len(block.text) - block.linked

    matched_slot = _match_content_slot(layout, alignment, positions, wrapper)
    wrapper_root = matched_slot and _find_longest_sibling(
        tree, non_link_chars, matched_slot
    )
    root = wrapper_root or _find_content_slot(tree, non_link_chars)
    boilerplate_slots = _find_boilerplate_slots(tree, root)
    blocks = [block for block in blocks if block.slot not in boilerplate_slots]
    non_link_chars = {
        slot: n_chars
        for slot, n_chars in non_link_chars.items()
        if slot not in boilerplate_slots
    }
    content_slots = _get_content_slot_range(tree, non_link_chars, root)
    nested_slots = tree.below(
        slot
        for slot in content_slots
        if slot != root and tree.labels[slot] not in _ARTICLE_TAGS
    )
    article_blocks = _remove_menus(
        tree, [block for block in blocks if block.slot in content_slots], root
    )

    excluded_slots = _find_embedded_boilerplate(
        tree, non_link_chars, blocks, content_slots
    ) | {slot for slot in nested_slots if positions[slot] in rotating}
    is_variable = set(variable_blocks).__contains__
    output_blocks = [
        block
        for block in article_blocks
        if is_variable(block) and block.slot not in excluded_slots
    ]
    if _is_article_version(tree, article_blocks, output_blocks):
        output_blocks = (
            [block for block in article_blocks if block.slot not in excluded_slots]
            if output_blocks
            else article_blocks
        )
    if wrapper_root:
        # A wrapper is needed to distinguish the page's headline from the site name.
        output_blocks = (
            _find_preceding_headline(
                tree, list(filter(is_variable, blocks)), content_slots
            )
            + output_blocks
        )
    return " ".join(block.text for block in output_blocks), bool(wrapper_root), []


def _is_article_version(
    tree: Tree, article_blocks: list[TextBlock], variable_blocks: list[TextBlock]
) -> bool:
    """Return whether the page is a near-duplicate of others on its host: no variable heading and mostly shared text."""
    variable_chars, total_chars = (
        sum(len(block.text) for block in blocks)
        for blocks in (variable_blocks, article_blocks)
    )
    return (
        not any(tree.tags[block.slot] in HEADING_TAGS for block in variable_blocks)
        and variable_chars <= (1 - _VERSION_OVERLAP) * total_chars
    )


def _remove_menus(tree: Tree, blocks: list[TextBlock], root: int) -> list[TextBlock]:
    """Remove lists, tables and containers that consist only of links.

    Such a list or table is kept if it is between paragraphs or is a direct child of an ``article``.
    """
    groups = tree.nearest(
        lambda slot: slot <= root
        or tree.tags[slot] in _LIST_AND_TABLE_TAGS + _CONTAINER_TAGS
    )
    non_heading_blocks = [
        (idx, block)
        for idx, block in enumerate(blocks)
        if tree.tags[block.slot] not in HEADING_TAGS
    ]
    prose_indices = [
        idx
        for idx, block in non_heading_blocks
        if block.linked <= _MENU_LINK_SHARE * len(block.text)
    ]
    groups_with_prose = {groups[blocks[idx].slot] for idx in prose_indices}

    def is_menu(idx: int, group: int) -> bool:
        is_embedded = (
            tree.tags[tree.parents[group]] == "article"
            or bool(prose_indices)
            and prose_indices[0] < idx < prose_indices[-1]
        )
        return group not in groups_with_prose and not (
            tree.tags[group] in _LIST_AND_TABLE_TAGS and is_embedded
        )

    menu_indices = {
        idx for idx, block in non_heading_blocks if is_menu(idx, groups[block.slot])
    }
    return [block for idx, block in enumerate(blocks) if idx not in menu_indices]
