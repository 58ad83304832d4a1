"""Drop lines that recur across documents with small variations, using only DataFrame functions.

Lines are parsed like log messages, with a fixed-depth parse tree (based on Drain, He et al., 2017). The first level
is a line's token count and the next levels are its leading tokens. Tokens that look like variable data are masked
with a wildcard up front. Within a leaf, the tokens that are least frequent at their position are masked too, as far
as the similarity threshold allows. The result is the line's template. Unlike an online parser, this is independent
of row order and needs no pairwise comparisons: it only uses counts, which are pre-aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import (
    DOC_KEY,
    left_join_by_doc_key,
    disable_broadcast,
    select_keyed_texts,
    stage,
)
from holdfast.operators.frames import lookup_join

WILDCARD = "<*>"
# Matches numbers, dates, versions, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


def find_template_lines(
    docs: DataFrame, min_documents: int = 10, depth: int = 2, similarity: float = 0.7
) -> DataFrame:
    """Return the lines whose template occurs in at least ``min_documents`` documents.

    The first ``depth`` tokens route a line to its leaf, and ``similarity`` is the minimum fraction of its tokens kept
    in its template. Each row has the document key, ``line`` (zero-based), ``template``, ``documents``, and ``first``,
    which indicates whether this document has the smallest key among those containing the template.
    """
    lines = select_keyed_texts(docs).select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    lines = lines.withColumn("tokens", _tokenize("content"))
    tree_path = [
        F.size("tokens"),
        *(_mask_token(F.get("tokens", level)) for level in range(depth)),
    ]
    line_leaves = stage(
        lines.where(F.col("content").rlike(r"\S")).select(
            *DOC_KEY, "line", F.xxhash64(*tree_path).alias("leaf")
        )
    )

    # A template cannot occur in more documents than its leaf, so infrequent leaves are pruned before parsing.
    leaf_counts = line_leaves.groupBy("leaf").agg(
        F.count_distinct(*DOC_KEY).alias("documents")
    )
    lines_to_parse = (
        lookup_join(
            line_leaves,
            leaf_counts.where(F.col("documents") >= min_documents),
            ["leaf"],
            "left_semi",
        )
        .groupBy(DOC_KEY)
        .agg(F.collect_set(F.struct("line", "leaf")).alias("wanted"))
    )
    candidates = stage(
        select_keyed_texts(docs)
        .join(disable_broadcast(lines_to_parse), DOC_KEY)
        .select(*DOC_KEY, F.split("text", "\n").alias("lines"), "wanted")
        .select(*DOC_KEY, "lines", F.inline("wanted"))
        .select(
            *DOC_KEY,
            "line",
            "leaf",
            F.array_join(_tokenize(F.col("lines")[F.col("line")]), " ").alias("plain")
        )
        .groupBy(*DOC_KEY, "leaf", _mask_line(F.col("plain")).alias("shape"))
        .agg(F.collect_set("line").alias("lines"))
    )

    templates = _assign_templates(
        candidates.groupBy("leaf", "shape").agg(F.count("*").alias("documents")),
        similarity,
    )
    fingerprinted = candidates.select(
        *DOC_KEY, "lines", _fingerprint("shape").alias("name")
    )
    parsed = stage(
        lookup_join(fingerprinted, templates, ["name"], "inner").select(
            *DOC_KEY, "lines", "template"
        )
    )
    doc_templates = parsed.select(
        *DOC_KEY, _fingerprint("template").alias("name")
    ).distinct()
    template_stats = doc_templates.groupBy("name").agg(
        F.count("*").alias("documents"), F.min(F.struct(*DOC_KEY)).alias("earliest")
    )
    frequent_templates = template_stats.where(F.col("documents") >= min_documents)
    is_first = (F.struct(*DOC_KEY) == F.col("earliest")).alias("first")
    matched = lookup_join(
        parsed.withColumn("name", _fingerprint("template")),
        frequent_templates,
        ["name"],
        "inner",
    )
    return matched.select(
        *DOC_KEY, F.explode("lines").alias("line"), "template", "documents", is_first
    )


def drop_template_lines(
    docs: DataFrame, keep_first: bool = True, max_share: float = 1.0, **options
) -> DataFrame:
    """Remove the lines found by :func:`find_template_lines` from ``text``; add ``n_lines`` and sorted ``dropped_lines``.

    With ``keep_first``, the document with the smallest id keeps its lines, so a heavily duplicated text is not removed
    from the corpus entirely. A text that would lose more than ``max_share`` of its characters is left unchanged.

    Blank lines are always kept, and a null text stays null with zero lines. Rows with the same id and text count as
    one document. Different texts with the same id are ordered by hash; null ids sort last. A very long text is split
    and rejoined in a single task, but its lines are counted separately. Empty input returns no rows.
    """
    template_lines = find_template_lines(docs, **options)
    template_lines = (
        template_lines.where(~F.col("first")) if keep_first else template_lines
    )
    dropped = stage(
        template_lines.groupBy(DOC_KEY).agg(
            F.sort_array(F.collect_list("line")).alias("dropped_lines")
        )
    )

    # Bind the split text once; referencing the split expression inside the lambda would re-evaluate it for every line.
    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped_lines"
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    cleaned_text = F.transform(F.array(F.split("text", "\n")), join_kept_lines)[0]
    joined = left_join_by_doc_key(docs, dropped)
    if max_share < 1:
        should_drop = F.col("dropped_lines").isNotNull() & (
            F.length(cleaned_text) >= (1 - max_share) * F.length("text")
        )
        joined = joined.withColumn(
            "dropped_lines", F.when(should_drop, F.col("dropped_lines"))
        )
    return joined.withColumns(
        {
            "text": F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(
                cleaned_text
            ),
            "n_lines": F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0)),
            "dropped_lines": F.coalesce("dropped_lines", F.array()),
        }
    )


def _tokenize(line: Column | str) -> Column:
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def _mask_token(token: Column) -> Column:
    return F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _mask_line(line: Column) -> Column:
    """Mask a line's variable tokens. A line with only variable tokens, such as a table row, is left unchanged."""
    masked = F.array_join(F.transform(F.split(line, " "), _mask_token), " ")
    has_words = F.trim(F.replace(masked, F.lit(WILDCARD))) != ""
    return F.when(line.rlike(_VARIABLE_TOKEN_PATTERN) & has_words, masked).otherwise(
        line
    )


def _fingerprint(column: str) -> Column:
    """Hash a potentially long string into a compact join key."""
    return F.unhex(F.md5(column))


def _assign_templates(shapes: DataFrame, similarity: float) -> DataFrame:
    """Map the fingerprint (``name``) of each distinct masked line (``shape``) to a ``template``, given document counts."""
    shapes = stage(shapes.withColumn("number", F.monotonically_increasing_id()))
    tokens = shapes.select(
        "number",
        "leaf",
        "documents",
        F.posexplode(F.split("shape", " ")).alias("place", "token"),
    )
    tokens = tokens.select(
        "number",
        "place",
        "documents",
        F.xxhash64("leaf", "place", "token").alias("cell"),
    )
    token_stats = tokens.groupBy("cell").agg(
        F.sum("documents").alias("support"), F.count("*").alias("shapes")
    )

    # Most tokens occur at their position in only one shape and have just its support, so join back only the rest.
    shared_tokens = (
        lookup_join(tokens, token_stats.where("shapes > 1"), ["cell"], "inner")
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "place")), asc=False).alias(
                "shared"
            )
        )
    )
    min_constants = F.ceil(F.size("tokens") * similarity - 1e-9).cast("int")
    constant_positions = F.filter(
        "shared",
        lambda token: token.support >= F.get("shared", min_constants - 1).support,
    ).place
    variable_positions = F.array_except(
        F.sequence(F.lit(0), F.size("tokens") - 1), constant_positions
    )
    template_tokens = F.concat(
        F.transform(
            constant_positions,
            lambda pos: F.struct(
                pos.alias("place"), F.col("tokens")[pos].alias("token")
            ),
        ),
        F.transform(
            variable_positions,
            lambda pos: F.struct(pos.alias("place"), F.lit(WILDCARD).alias("token")),
        ),
    )
    template = F.when(
        F.array_size("shared") >= min_constants,
        F.array_join(F.sort_array(template_tokens).token, " "),
    )
    return (
        shapes.join(shared_tokens, "number", "left")
        .withColumn("tokens", F.split("shape", " "))
        .select(
            _fingerprint("shape").alias("name"),
            F.coalesce(template, "shape").alias("template"),
        )
    )
