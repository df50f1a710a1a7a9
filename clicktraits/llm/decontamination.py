"""Detect benchmark items in documents, even with changed numbers, names or units. Uses only built-in Spark functions.

Both sides are normalised to *templates*: lower-case words, with a typed placeholder for every number, unit and
capitalised name. Adjacent placeholders of the same type merge into one *slot*, so "Tom has 3" matches "Mary Jane has
twenty-five". Sliding windows over the templates are joined on their hash. The hits at the same offset between a
document and an item form an *alignment*, which is a match if it covers enough of the item and fills its slots
consistently: where the item has "Tom" twice, the document has the same name in both positions.

An item with too few literal words for template matching, such as "What is 17 * 23?", is matched *verbatim*: on its
lower-case words, including the original numbers, units and names.

Only windows *specific* to an item count as evidence for it. A window shared by many items, such as an instruction, is
stored once with its item count, and passages repeated within an item are deduplicated. This limits join fan-out: a
document window joins to only a few rows, regardless of how many items contain it.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from clicktraits.functions.sql import array_of, to_columns, listed, literal
from clicktraits.llm.documents import (
    TEXT,
    project_with_barrier,
    select_key_and_text,
    select_key_and_row,
)
from clicktraits.operators.joins import lookup_join
from clicktraits.operators.sizing import estimated_bytes
from clicktraits.operators.skew import HotKeys
from clicktraits.sources.scratch import materialize

# English numerals. "one" is excluded because it is just as often a pronoun.
NUMBER_WORDS = """
    zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm km ft meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches foot feet yard yards mile miles
    mg kg lb lbs oz gram grams kilogram kilograms ounce ounces pound pounds ton tons
    ml liter liters litre litres milliliter milliliters cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ dollar dollars cent cents euro euros yen
    percent degree degrees
""".split()

# Scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{323AF}"

# A token is a word, one letter of an unspaced script, a number with separators, or a currency sign before a number.
_WORD_PATTERN = rf"[a-z[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]][a-z[[\p{{L}}\p{{M}}]&&[^{_UNSPACED_SCRIPTS}]]]*"
_TOKEN_PATTERN = (
    _WORD_PATTERN + r"|\p{L}\p{M}*|\p{N}+(?:[.,]\p{N}{1,99}){0,9}|[$€£¥](?=\p{N})"
)
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"
_NOT_LOWER = r"^\P{Ll}"

# This many consecutive tokens without a lower-case word are treated as title-case text rather than names.
_TITLE_CASE_RUN_LENGTH = 6

_PLACEHOLDERS = ("<unit>", "<number>", "<name>")

# The ``reading`` value of the verbatim variant, which has no placeholders.
_VERBATIM_MARKER = 3

_BYTES_PER_WINDOW = 64

# Groups a window's words into one array per slot or literal word.
_WORD_RUNS_EXPR = "transform(sequence(1, length), n -> slice(words, bounds[n - 1] - bounds[0] + 1, bounds[n] - bounds[n - 1]))"


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for accepting an alignment as a match.

    Each window hashes ``window`` slots and literal words; a shorter item forms a single window. A window needs at least
    ``min_literals`` literal words. An alignment must cover ``min_covered`` item tokens, or all that the item's windows
    cover. Its consistency is the fraction of distinct slot values that a one-to-one substitution can explain.

    An item with fewer than ``min_literals`` tokens in total, such as "the", only matches documents with no other tokens.

    A window is item-specific if at most ``max_sharing`` items contain it. An item with no such window falls back to
    its least shared windows.
    """

    window: int = 8
    min_literals: int = 3
    min_covered: int = 13
    min_consistency: float = 0.8
    max_sharing: int = 4
    broadcast_windows: int = 1_000_000

    def __post_init__(self):
        if not 1 <= self.min_literals <= self.window:
            raise ValueError("min_literals must be between 1 and window")


def _is_name(index: str) -> str:
    """Return a SQL predicate that checks if the token at ``index`` is capitalised and not in a title-case passage."""
    title_case_checks = (
        " AND ".join(
            f"get(tokens, {index} {sign} {step}) RLIKE {literal(_NOT_LOWER)}"
            for step in range(1, _TITLE_CASE_RUN_LENGTH)
        )
        for sign in "+-"
    )
    return f"tokens[{index}] RLIKE {literal(_CAPITALISED)} AND ({' OR '.join(title_case_checks)}) IS NOT TRUE"


def _words(df: DataFrame, key: str) -> DataFrame:
    tokens = project_with_barrier(
        df, [key], tokens=f"regexp_extract_all(text, {literal(_TOKEN_PATTERN)}, 0)"
    )
    return project_with_barrier(
        tokens, [key, "tokens"], words="transform(tokens, token -> lower(token))"
    )


def _build_verbatim_templates(df: DataFrame, key: str) -> DataFrame:
    """Like ``_build_templates``, but without placeholders. A prefix prevents matches with regular template windows."""
    return project_with_barrier(
        _words(df, key),
        [key, "words"],
        template="transform(words, word -> '=' || word)",
    )


def _build_templates(df: DataFrame, key: str, mask_names: bool = True) -> DataFrame:
    """Return ``key``, the lower-case ``words`` of ``text``, and a ``template`` array of the same length."""
    words = _words(df, key)
    canonical_expr = f"""CASE
        WHEN word IN ({listed(map(literal, UNITS))}) THEN '<unit>'
        WHEN word < 'A' OR word IN ({listed(map(literal, NUMBER_WORDS))}) THEN '<number>'
        WHEN {mask_names} AND word != tokens[at] AND {_is_name("at")} THEN '<name>'
        ELSE word END"""
    return project_with_barrier(
        words,
        [key, "words"],
        template=f"transform(words, (word, at) -> {canonical_expr})",
    )


def _hash_windows(
    templates: DataFrame, length_expr: str, lengths: Iterable[int]
) -> DataFrame:
    """Return one row per window with its ``place`` and ``hash``, for each of ``lengths`` that ``length_expr`` yields.

    ``place`` is the window's position, counted in slots and literal words. ``bounds`` holds the starting token offset
    of each of these, followed by the window's end offset. ``words`` and ``template`` are sliced to the window.
    """
    continues_slot = "startswith(get(template, at), '<') AND get(template, at) = get(template, at - 1)"
    starts_expr = (
        f"filter(sequence(0, size(template)), at -> ({continues_slot}) IS NOT TRUE)"
    )
    merged = project_with_barrier(
        templates, templates.columns, starts=starts_expr
    ).selectExpr("*", "size(starts) - 1 AS places")
    with_length = merged.selectExpr("*", f"{length_expr} AS length").where(
        "length BETWEEN 1 AND places"
    )
    hash_cases = (
        f"WHEN {n} THEN xxhash64({listed(f'template[starts[place + {step}]]' for step in range(n))})"
        for n in lengths
    )
    slice_args = "starts[place] + 1, starts[place + length] - starts[place]"
    return with_length.selectExpr(
        "*", "explode(sequence(0, places - length)) AS place"
    ).selectExpr(
        "* EXCEPT (words, template, starts, places)",
        f"CASE length {' '.join(hash_cases)} ELSE 0L END AS hash",
        "slice(starts, place + 1, length + 1) AS bounds",
        *(f"slice({name}, {slice_args}) AS {name}" for name in ("words", "template")),
    )


def _build_case_variants(texts: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Build the template variants that a copy of an item can have, since name detection is case-sensitive.

    ``reading`` identifies the variant: the item as written, or with its names as literal words. An item so short that it
    must match in full gets a third with its first word's case flipped, as happens when it is quoted mid-sentence.
    """
    original, unmasked = (
        _build_templates(texts, "item", mask_names) for mask_names in (True, False)
    )
    flip_case_expr = "CASE WHEN token = '<name>' THEN words[0] WHEN startswith(token, '<') THEN token ELSE '<name>' END"
    short_items = original.where(
        f"size(template) <= {max(settings.window, settings.min_covered)}"
    )
    quoted = short_items.withColumn(
        "template",
        expr(
            f"transform(template, (token, at) -> if(at = 0, {flip_case_expr}, token))"
        ),
    )
    variants = (
        df.withColumn("reading", lit(variant_id))
        for variant_id, df in enumerate((original, unmasked, quoted))
    )
    return reduce(DataFrame.union, variants)


def _deduplicate_items(items: DataFrame) -> DataFrame:
    distinct_items = items.selectExpr(
        "CAST(item_id AS BIGINT) AS item_id", f"{TEXT} AS text"
    ).distinct()
    return distinct_items.selectExpr("*", "xxhash64(text) AS text_hash")


def _collapse_variants(texts: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Keep one representative of each large group of ``texts`` that differ only by a one-to-one slot substitution."""
    repeat_pattern = "transform(words, (word, at) -> IF(startswith(template[at], '<'), array_position(words, word), 0))"
    with_group_size = _build_templates(texts, "item").selectExpr(
        "*", "count(1) OVER (PARTITION BY xxhash64(template)) AS family"
    )
    rank_expr = f"row_number() OVER (PARTITION BY xxhash64(template), {repeat_pattern} ORDER BY item) AS rank"
    duplicates = (
        with_group_size.where(f"family > {settings.max_sharing}")
        .selectExpr("item", rank_expr)
        .where("rank > 1")
    )
    return texts.join(materialize(duplicates), "item", "left_anti")


def _build_all_windows(items: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the usable windows for each ``reading`` of each distinct item text, with their item count in ``sharing``.

    Collapsed variants, and items whose original template has no usable window, fall back to verbatim windows.
    """
    text_counts = _deduplicate_items(items).groupBy("text_hash", "text").count()
    texts = text_counts.selectExpr("struct(text_hash, count AS copies) AS item", "text")

    def build_windows(templates: DataFrame) -> DataFrame:
        with_token_count = templates.selectExpr("*", "size(template) AS item_tokens")
        return _hash_windows(
            with_token_count,
            f"least(places, {settings.window})",
            range(1, settings.window + 1),
        )

    literals_expr = reduce(
        lambda acc, placeholder: f"array_remove({acc}, {literal(placeholder)})",
        _PLACEHOLDERS,
        "template",
    )
    template_windows = build_windows(
        _build_case_variants(_collapse_variants(texts, settings), settings)
    )
    usable = materialize(
        template_windows.where(f"size({literals_expr}) >= {settings.min_literals}")
    )
    fallback_texts = texts.join(
        usable.where("reading = 0").select("item").distinct(), "item", "left_anti"
    )
    usable = usable.unionByName(
        build_windows(
            _build_verbatim_templates(fallback_texts, "item").withColumn(
                "reading", lit(_VERBATIM_MARKER)
            )
        )
    )
    return usable.join(
        usable.groupBy("hash").agg(expr("count(DISTINCT item) AS sharing")), "hash"
    )


def build_item_windows(items: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the windows used to match each ``reading`` of each item, with the values of their ``slots``.

    A slot at either end of the item has an ``edge``: the ``slice`` index of the slot's words within a matched value
    that extends into the surrounding text. A repeated window is dropped only if all the context close enough to count
    towards the same match also repeats, so the first occurrence of every matchable passage stays intact.
    """
    partition_by = "PARTITION BY item, reading"
    radius = max(settings.min_covered - settings.window, 0)
    frames = (
        f"{radius} PRECEDING AND CURRENT ROW",
        f"CURRENT ROW AND {radius} FOLLOWING",
    )
    context_hashes = listed(
        f"collect_list(hash) OVER ({partition_by} ORDER BY place RANGE BETWEEN {frame})"
        for frame in frames
    )
    usable = (
        _build_all_windows(items, settings)
        .selectExpr(
            "*",
            f"xxhash64({context_hashes}) AS context",
            f"min(sharing) OVER ({partition_by}) AS least_sharing",
        )
        .selectExpr(
            "*", f"min(place) OVER ({partition_by}, hash, context) AS first_place"
        )
        .where(
            f"sharing <= greatest({settings.max_sharing}, least_sharing) AND place = first_place"
        )
    )
    prev_stop_expr = (
        "lag(bounds[length]) OVER (PARTITION BY item, reading ORDER BY place)"
    )
    edge_expr = "CASE WHEN bounds[n] = 0 THEN -size(run) WHEN bounds[n + 1] = item_tokens THEN 1 END"
    kind_expr = "template[bounds[n] - bounds[0]]"
    slot_expr = f"if(startswith({kind_expr}, '<'), ({kind_expr} AS kind, run AS words, {edge_expr} AS edge), NULL)"
    return usable.selectExpr(
        "*", f"bounds[length] - greatest(bounds[0], {prev_stop_expr}) AS added"
    ).selectExpr(
        "item",
        "reading",
        "hash",
        "item_tokens",
        "place AS item_place",
        "length AS item_length",
        "(bounds[0] AS start, bounds[length] AS stop) AS span",
        "sum(added) OVER (PARTITION BY item, reading) AS coverable",
        f"transform({_WORD_RUNS_EXPR}, (run, n) -> {slot_expr}) AS slots",
    )


def _hits(
    docs: DataFrame, item_windows: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Join document windows to ``item_windows`` on their hash."""
    counts = (
        item_windows.groupBy(col("reading") == _VERBATIM_MARKER, "item_length")
        .count()
        .collect()
    )
    lengths = sorted(
        length for is_verbatim, length, _ in counts if not is_verbatim
    ) or [settings.window]
    verbatim_lengths = sorted(
        length for is_verbatim, length, _ in counts if is_verbatim
    )

    def build_windows(texts: DataFrame) -> DataFrame:
        windows = _hash_windows(
            _build_templates(texts, "row_key"),
            f"explode({array_of(map(str, lengths))})",
            lengths,
        )
        if verbatim_lengths:
            valid_lengths = f"filter({array_of(map(str, verbatim_lengths))}, n -> n >= {settings.min_literals} OR n = places)"
            windows = windows.unionByName(
                _hash_windows(
                    _build_verbatim_templates(texts, "row_key"),
                    f"explode({valid_lengths})",
                    verbatim_lengths,
                )
            )
        return windows.drop("template")

    texts = select_key_and_text(docs)
    size_in_windows = max(
        sum(count for *_, count in counts),
        estimated_bytes(item_windows) / _BYTES_PER_WINDOW,
    )
    if size_in_windows <= settings.broadcast_windows:
        return build_windows(texts).join(broadcast(item_windows), "hash")
    return lookup_join(
        build_windows(texts),
        item_windows,
        ["hash"],
        ["row_key"],
        HotKeys(texts, ["hash"], build_windows),
        "inner",
    )


def _slot_pairs_expr() -> str:
    """Return SQL pairing each ``slot`` of a hit with its ``filling``: word by word, or as phrases if lengths differ.

    A longer value at an item boundary may include surrounding text, so it is truncated and has ``sure`` set to false.
    """

    def zip_pairs(item_words: str, doc_words: str, is_certain: bool = True) -> str:
        pair_expr = (
            f"(slot.kind || word AS slot, filling AS filling, {is_certain} AS sure)"
        )
        return f"zip_with({item_words}, {doc_words}, (word, filling) -> {pair_expr})"

    pairs_expr = f"""CASE
        WHEN slot IS NULL THEN NULL
        WHEN size(run) = size(slot.words) THEN {zip_pairs("slot.words", "run")}
        WHEN size(run) > size(slot.words) AND slot.edge IS NOT NULL
            THEN {zip_pairs("slot.words", "slice(run, slot.edge, size(slot.words))", is_certain=False)}
        ELSE {zip_pairs("array(concat_ws(' ', slot.words))", "array(concat_ws(' ', run))")} END"""
    return f"flatten(array_compact(zip_with(slots, {_WORD_RUNS_EXPR}, (slot, run) -> {pairs_expr})))"


def _find_best_matches(
    docs: DataFrame, items: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the best accepted alignment per ``row_key`` and item text (``text_hash``, shared by ``copies`` items)."""
    hits = _hits(
        docs, materialize(build_item_windows(items, settings)), settings
    ).selectExpr(
        "*",
        "place - item_place AS shift",
        f"{_slot_pairs_expr()} AS pairs",
        "if(slots[0].edge < 0, greatest(bounds[0], bounds[1] + slots[0].edge), bounds[0]) AS first_token",
    )
    alignments = hits.groupBy(
        "row_key", "item", "reading", "shift", "item_tokens", "coverable"
    ).agg(
        expr("sort_array(collect_set(span)) AS spans"),
        expr("array_distinct(flatten(collect_set(pairs))) AS pairs"),
        expr("min(first_token) AS first_token"),
    )
    merge_spans = "(seen, span) -> (seen.tokens + span.stop - greatest(span.start, seen.stop) AS tokens, span.stop AS stop)"
    one_to_one = (
        "least(size(array_distinct(sure.slot)), size(array_distinct(sure.filling)))"
    )
    changed_pairs = (
        "filter(pairs, pair -> NOT endswith(pair.slot, '>' || pair.filling))"
    )
    scored = alignments.selectExpr(
        "*", "filter(pairs, pair -> pair.sure) AS sure"
    ).selectExpr(
        "*",
        f"aggregate(spans, (0 AS tokens, 0 AS stop), {merge_spans}, seen -> seen.tokens) AS covered_tokens",
        f"coalesce(try_divide({one_to_one}, size(sure)), 1D) AS consistency",
        f"size(array_distinct({changed_pairs}.slot)) AS changed_slots",
    )
    has_min_coverage = f"covered_tokens >= least({settings.min_covered}, coverable)"
    accepted = scored.where(
        f"{has_min_coverage} AND consistency >= {literal(float(settings.min_consistency))}"
    )
    best_expr = "min(struct(-covered_tokens AS rank, changed_slots, first_token, covered_tokens, item_tokens, consistency))"
    best_matches = accepted.groupBy("row_key", "item").agg(expr(f"{best_expr} AS best"))
    return best_matches.select("row_key", "item.*", "best.*").drop("rank")


def find_item_matches(
    docs: DataFrame, items: DataFrame, settings: TemplateSettings | None = None
) -> DataFrame:
    """Return one row per distinct document and distinct row of ``items`` (``item_id``, ``text``) found in it.

    The result has ``doc_id``, ``item_id`` and the alignment's ``first_token`` in the document, ``covered_tokens`` out of
    ``item_tokens``, ``consistency`` and ``changed_slots`` (0 for an unmodified copy). The alignment with the highest
    coverage is reported, with ties broken by fewest changes, then earliest position. Null and empty texts never match.

    Item texts are deduplicated before matching. Item windows are broadcast if there are at most ``broadcast_windows``
    of them and they are not unusually large. In that case only the hits are shuffled.
    """
    matches = _find_best_matches(docs, items, settings or TemplateSettings())
    item_ids = materialize(_deduplicate_items(items).drop("text"))
    with_item_ids = lookup_join(
        matches, item_ids, ["text_hash"], ["row_key"], how="inner"
    )
    return with_item_ids.select(
        "row_key.doc_id",
        "item_id",
        *matches.drop("row_key", "text_hash", "copies").columns,
    )


def find_shared_passages(
    docs: DataFrame, items: DataFrame, settings: TemplateSettings | None = None
) -> DataFrame:
    """Return the distinct documents containing text shared by too many items to be attributed to any one of them.

    Each row has ``doc_id``, the number of ``shared_windows``, and ``most_items``, the highest item count among them.
    """
    settings = settings or TemplateSettings()
    shared_windows = _build_all_windows(items, settings).where(
        f"sharing > {settings.max_sharing}"
    )
    distinct_windows = shared_windows.groupBy("hash", "sharing").agg(
        *to_columns("max(reading) AS reading", "max(length) AS item_length")
    )
    aggregations = to_columns(
        "count(DISTINCT place) AS shared_windows", "max(sharing) AS most_items"
    )
    doc_stats = (
        _hits(docs, materialize(distinct_windows), settings)
        .groupBy("row_key")
        .agg(*aggregations)
    )
    return doc_stats.selectExpr("row_key.doc_id", "* EXCEPT (row_key)")


def find_skipped_items(
    items: DataFrame, settings: TemplateSettings | None = None
) -> DataFrame:
    """Return ``item_id`` and the number of ``tokens`` for distinct items too short to match within longer documents."""
    token_counts = _words(_deduplicate_items(items), "item_id").selectExpr(
        "item_id", "size(words) AS tokens"
    )
    return token_counts.where(
        f"tokens < {(settings or TemplateSettings()).min_literals}"
    )


def _join_matches(df: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    # Duplicate rows can only be distinguished by their partition id.
    return lookup_join(
        df,
        materialize(matches),
        ["row_key"],
        ["spark_partition_id()"],
        HotKeys(df, ["row_key"]),
        how,
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, settings: TemplateSettings | None = None
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and total ``covered_tokens`` for each row of ``docs``."""
    aggregations = to_columns(
        "sum(copies) AS n_items", "sum(copies * covered_tokens) AS covered_tokens"
    )
    doc_stats = (
        _find_best_matches(docs, items, settings or TemplateSettings())
        .groupBy("row_key")
        .agg(*aggregations)
    )
    flagged = _join_matches(
        materialize(select_key_and_text(docs).select("row_key")), doc_stats, "left"
    ).fillna(0)
    return flagged.selectExpr(
        "row_key.doc_id", "n_items > 0 AS contaminated", "n_items", "covered_tokens"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: TemplateSettings | None = None
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_item_matches`` matches. Rows sharing an id are evaluated independently."""
    contaminated_keys = (
        _find_best_matches(docs, items, settings or TemplateSettings())
        .select("row_key")
        .distinct()
    )
    return _join_matches(
        select_key_and_row(docs), contaminated_keys, "left_anti"
    ).select("row.*")
