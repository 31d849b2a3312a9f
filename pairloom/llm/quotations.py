"""Convert threads with quoted messages into reply-ordered chats with the quotes removed.

A line's quote level is its number of leading ``>`` markers, and a *passage* is a run of lines at
the same level. Passages and their lines are normalized and hashed. Each quoted hash is matched to
the latest earlier message in the conversation that contains it unquoted. Matching uses a running
maximum, so frequently repeated passages cannot cause a join explosion. Only built-in expressions
are used, and a large conversation is never collected in one place.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import evaluate_once
from pairloom.functions.text import lower
from pairloom.llm.columns import bind, index_range, named, running_totals, sanitize_text
from pairloom.llm.reply_order import reply_order
from pairloom.plans.limits import TASK_ROWS
from pairloom.plans.ordering import add_running_aggregates
from pairloom.plans.scratch import (
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)
from pairloom.plans.skew import KeyCounts

QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
# Attribution line that email clients insert above a quotation, in four languages.
ATTRIBUTION_PATTERN = r"(?:wrote|said|schrieb(?: [^:]{1,80})?|a écrit|escribió) ?:\s*$"
CODE_FENCE_PATTERN = r"^ {0,3}```"
# Any word separator other than a single space. Listing a-z avoids most Unicode lookups.
WORD_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{N}](?:[^a-z\p{L}\p{N}]+|(?<! ))"
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


@dataclass(frozen=True)
class Threads:
    """Conversations with linked quotations. ``message`` is numbered from 1 per conversation.

    ``messages`` has ``conv_id``, ``message``, ``turn``, ``role``, the ``text`` without quotes,
    ``reply_to`` (null for the first), ``position`` and ``depth`` in the reply tree, ``n_quotes``
    and ``n_linked``. ``links`` has one row per quoted passage, with ``conv_id``, ``message``, its
    first ``line``, its quote ``level`` and its ``source`` message (null if unmatched).
    """

    messages: DataFrame
    links: DataFrame

    def chats(
        self, template: str = CHAT_TEMPLATE, part_messages: int = 1_000
    ) -> DataFrame:
        """Render each conversation as ``text`` in reply order, using a role and text ``template``.

        Each row is one ``part`` of at most ``part_messages`` messages, so a large conversation
        spans several rows. A null role is rendered as ``unknown``.
        """
        formatted = F.format_string(
            template, F.coalesce("role", F.lit("unknown")), "text"
        )
        entry = F.struct("position", "message", formatted.alias("text"))
        ordered = F.sort_array(F.collect_list(entry))
        return self.messages.groupBy(
            "conv_id", F.expr(f"(position - 1) div {part_messages} AS part")
        ).agg(
            F.count("*").alias("n_messages"),
            F.sum("n_quotes").alias("n_quotes"),
            F.sum("n_linked").alias("n_linked"),
            ordered["message"].alias("order"),
            F.concat_ws("", ordered["text"]).alias("text"),
        )


def link_quotations(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> Threads:
    """Link quotations to their source messages and order each message after its parent.

    Matching ignores case, punctuation and line wrapping. If a quotation matches no complete passage
    in an earlier message, its longest matching line determines the source. A message's parent is
    the latest source of its outermost linked quotations, falling back to the previous message.
    Quotations and their attribution lines are removed whether or not they are linked. Fenced code
    is never treated as a quotation.

    Messages are numbered by turn (nulls last), with ties broken by role and a digest of the
    unquoted text. Rows are deduplicated, null text is treated as empty, and null conversation ids
    form a single conversation.
    """
    df = messages.select(
        named(conversation), named(turn), named(role), sanitize_text(text)
    )
    df = df.toDF("conv_id", "turn", "role", "text")
    df = df.withColumn("thread", F.to_json(F.struct("conv_id")))
    with eager_shuffle_cleanup(messages.sparkSession):
        max_thread_size = KeyCounts.of(df, "thread").largest
        parsed, max_hashes = _parse_messages(df, max_thread_size)
        hashes = parsed.selectExpr("thread", "conv_id", "message", "inline(hashes)")
        links = materialize(_find_quote_sources(hashes, max_hashes))
        replies = materialize(_resolve_replies(parsed, links))
        positions = replies.join(
            reply_order(replies, max_thread_size), ["thread", "message"]
        )
    return Threads(
        _with_tree_positions(parsed, positions, max_thread_size), links.drop("thread")
    )


def quote_levels(text: Column) -> Column:
    """Return each line's ``level``, unprefixed ``text`` and whether it ``introduces`` a quote."""

    def parse_line(line: Column, fence_count: Column) -> Column:
        def to_struct(prefix: Column) -> Column:
            level = F.regexp_count(prefix, F.lit(">"))
            return F.struct(
                level.alias("level"), F.substr(line, F.length(prefix) + 1).alias("text")
            )

        prefix = F.when(
            fence_count % 2 == 0, F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
        ).otherwise("")
        return bind(prefix, to_struct)

    def parse_lines(lines: Column) -> Column:
        def running_fence_counts(fences: Column) -> Column:
            return F.when(
                F.array_contains(fences, 1), running_totals(fences)
            ).otherwise(fences)

        is_fence = F.transform(
            lines, lambda line: line.rlike(CODE_FENCE_PATTERN).cast("int")
        )
        return F.zip_with(lines, bind(is_fence, running_fence_counts), parse_line)

    def flag_attributions(lines: Column) -> Column:
        def flag_line(line: Column, i: Column) -> Column:
            next_line = F.get(
                lines, i + 1 + (F.get(lines, i + 1)["text"] == "").cast("int")
            )
            is_attribution = F.when(
                next_line["level"] > line["level"],
                line["text"].rlike(ATTRIBUTION_PATTERN),
            )
            return line.withField("introduces", is_attribution.otherwise(False))

        return F.transform(lines, flag_line)

    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return bind(bind(lines, parse_lines), flag_attributions)


def normalize_text(text: Column) -> Column:
    """Lowercase the text and join its alphanumeric tokens with single spaces."""
    return F.trim(F.regexp_replace(lower(text), WORD_SEPARATOR_PATTERN, " "))


def _parse_messages(df: DataFrame, max_thread_size: int) -> tuple[DataFrame, int]:
    """Strip quotes from messages, hash their passages, then deduplicate and number them.

    Returns the materialized messages and an upper bound on the number of ``hashes`` per thread.
    """
    unquoted_lines = F.filter(
        "lines", lambda line: (line["level"] == 0) & ~line["introduces"]
    )["text"]
    stripped = df.withColumn(
        "lines", evaluate_once(quote_levels(F.col("text")))
    ).select(
        *("thread", "conv_id", "turn", "role"),
        F.unhex(F.md5("text")).alias("raw_digest"),
        F.btrim(F.array_join(unquoted_lines, "\n"), F.lit("\n")).alias("text"),
        _hashed_passages(F.col("lines")).alias("hashes"),
    )
    sort_columns = {"is_last": F.isnull("turn"), "digest": F.md5("text")}
    numbered = add_running_aggregates(
        _partition_by_thread(stripped, max_thread_size)
        .distinct()
        .withColumns(sort_columns),
        "thread",
        ["is_last", "turn", "role", "digest", "raw_digest"],
        sums={"message": F.lit(1)},
        largest=max_thread_size,
    )
    parsed, metrics = materialize_with_metrics(
        numbered.drop(*sort_columns, "raw_digest"), hashes=F.max(F.size("hashes"))
    )
    return parsed, max(max_thread_size, 1) * metrics.hashes


def _partition_by_thread(
    df: DataFrame, max_thread_rows: int, key: str = "thread"
) -> DataFrame:
    """Repartition by thread if the largest fits in one task, so later steps share one shuffle."""
    return df.repartition(key) if max_thread_rows <= TASK_ROWS.of(df) else df


def _hashed_passages(lines: Column) -> Column:
    """Return the ``hash`` and ``length`` of each normalized passage and of each of its lines.

    Every entry has the passage's first ``line`` and ``level``. Lines without words split passages.
    """

    def normalize_line(line: Column) -> Column:
        return F.when(line["introduces"], "").otherwise(normalize_text(line["text"]))

    def hash_passages(normalized: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            def is_boundary(i: Column) -> Column:
                same_level = F.get(lines, i + offset)["level"] == lines[i]["level"]
                same_passage = (
                    same_level & (F.get(normalized, i + offset) != "")
                ).eqNullSafe(True)
                return (normalized[i] != "") & ~same_passage

            return F.filter(index_range(F.size(normalized)), is_boundary)

        def hash_passage(first: Column, last: Column) -> Column:
            passage_lines = F.transform(
                F.sequence(first, last), lambda i: normalized[i]
            )
            return F.transform(
                bind(
                    passage_lines,
                    lambda texts: F.array_union(
                        texts, F.array(F.array_join(texts, " "))
                    ),
                ),
                lambda text: F.struct(
                    first.alias("line"),
                    lines[first]["level"].alias("level"),
                    F.xxhash64(text).alias("hash"),
                    F.length(text).alias("length"),
                ),
            )

        return F.flatten(
            F.zip_with(find_boundaries(-1), find_boundaries(1), hash_passage)
        )

    return bind(F.transform(lines, normalize_line), hash_passages)


def _find_quote_sources(hashes: DataFrame, max_hashes: int) -> DataFrame:
    """Link each quoted passage to the latest earlier message with its longest match unquoted.

    ``max_hashes`` is an upper bound on hashes per thread. Exact counts per match key are computed
    only if it exceeds the task row limit.
    """
    match_keys = ["thread", "hash", "length"]
    flagged = _partition_by_thread(hashes, max_hashes).withColumn(
        "is_own", F.col("level") == 0
    )
    if max_hashes > TASK_ROWS.of(hashes):
        max_hashes = KeyCounts.of(
            hashes.select(F.xxhash64(*match_keys).alias("key")), "key"
        ).largest
    with_sources = add_running_aggregates(
        flagged,
        match_keys,
        ["message", "is_own", "line"],
        maxima={"source": F.expr("if(is_own, message, NULL)")},
        largest=max_hashes,
    )
    return (
        with_sources.filter("NOT is_own")
        .groupBy("thread", "conv_id", "message", "line", "level")
        .agg(
            F.expr(
                "max_by(source, struct(source IS NOT NULL, length, source)) AS source"
            )
        )
    )


def _resolve_replies(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Return each message's parent (0 for the first message) and its quote counts."""
    quote_stats = links.groupBy("thread", "message").agg(
        F.count("*").alias("n_quotes"),
        F.count("source").alias("n_linked"),
        F.expr(
            "max(struct(-level, source)) FILTER (WHERE source IS NOT NULL) AS outermost"
        ),
    )
    return messages.join(quote_stats, ["thread", "message"], "left").selectExpr(
        "thread",
        "conv_id",
        "message",
        "coalesce(outermost.source, message - 1) AS reply_to",
        "nvl(n_quotes, 0) AS n_quotes",
        "nvl(n_linked, 0) AS n_linked",
    )


def _with_tree_positions(
    messages: DataFrame, positions: DataFrame, max_thread_size: int
) -> DataFrame:
    """Add each message's position in the reply tree.

    The inputs are combined with a union and an aggregation. Unlike a join, this can keep them
    partitioned by conversation alone, so building the chats does not reshuffle the text.
    """
    keys = ["conv_id", "message"]
    position_expr = "struct(nullif(reply_to, 0) AS reply_to, position, depth, n_quotes, n_linked) AS place"
    unioned = messages.selectExpr(
        *keys, "struct(turn, role, text) AS said"
    ).unionByName(positions.selectExpr(*keys, position_expr), allowMissingColumns=True)
    aggregates = [
        F.first(name, ignorenulls=True).alias(name) for name in ("said", "place")
    ]
    merged = (
        _partition_by_thread(unioned, max_thread_size, "conv_id")
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return merged.select(*keys, "said.*", "place.*")
