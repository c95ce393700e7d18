"""Thread email and forum messages into conversations by matching quoted text, using only built-in Spark functions.

A line's quote level is its number of leading `>` markers. Consecutive lines at the same level are joined and split
into sentences (passages), so matching tolerates rewrapping and partial quotes. Passages are hashed ignoring case,
whitespace and punctuation. A quoted passage counts toward the score of all its sources (counted in `holders`): the
earlier messages in the same forum that contain it as unquoted text.

The latest source of each passage is scored first. Other sources are scored only if they could still beat that score,
so a signature or a widely copied message does not cause a many-to-many join between replies and copies.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    desc,
    exists,
    expr,
    first,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickerloom.distributed.joins import lookup_join, filter_by_keys, salted_join
from tickerloom.distributed.ranking import with_global_row_number
from tickerloom.workspace import PersistFn, materialize, new_temp_path, scratch_tables

QUOTE_MARKS = "> \t"
QUOTED_LINE = r"(?m)^[ \t]*>[^\n]*\n?"
# The attribution line that email clients add above a quote, such as "On Monday, Kim wrote:".
ATTRIBUTION_TEXT = r"[^\n]*+(?<=(?:wrote|writes):[ \t]{0,9})"
ATTRIBUTION_LINE = rf"(?m)^(?![> \t]*\\){ATTRIBUTION_TEXT}\n(?=\s*>)"
# As in Markdown, a leading backslash escapes a line that would otherwise parse as a quote or an attribution.
NEEDS_ESCAPE = rf"(?=\\*+[ \t]*>|{ATTRIBUTION_TEXT})"
SENTENCE_END = r"[.!?]\s"
WORD_CHAR = r"[\p{L}\p{N}]"
NON_WORD_CHARS = r"[^\p{L}\p{N}\n]+"
# Each passage is partitioned into spans of this many message IDs to spread frequent passages across tasks.
MESSAGES_PER_SPAN = 1024
# Each quote fans out to every source of its passage, so salting starts at this low number of quotes per passage.
QUOTES_PER_SALT = 32


def link_replies(messages: DataFrame) -> DataFrame:
    """Thread messages with the columns `forum`, `sent`, `role` and `text`, where `sent` is any orderable type.

    Returns those columns, with quotes and their attribution lines removed from the text, plus:

    - `message_id`: the row number ordered by forum and `sent`. Nulls sort first; role and a text hash break ties.
    - `parent_id` and `parent_sent`: the earlier message being replied to, or null. The parent is the message with
      the most text quoted at the lowest quote level; ties go to the later message.
    - `conversation_id` and `depth`: the ID of the thread's root message, and the distance to that root.
    - `position`: the zero-based index in the conversation, ordered by depth and ID, so replies follow their parents.

    Duplicate rows are deduplicated, a null forum is treated as a separate forum, and null text is treated as empty.
    A message with no matched quotes starts a new conversation. Lines without a letter or digit, such as an emoji,
    are matched literally when there is no other text to match on.
    """
    identity = struct("forum", "sent", "role", xxhash64("text").alias("text_hash"))
    df = messages.select(
        identity.alias("identity"), _strip_attributions(col("text")).alias("text")
    )
    # Parse each text once, in the scan stage. Only the hashes and, at the end, the unquoted text are shuffled.
    spark = messages.sparkSession
    path = new_temp_path(messages.sparkSession, "messages")
    df = _with_passages(df).select(
        "identity", "passages", _strip_quotes(col("text")).alias("text")
    )
    df.write.parquet(path)
    df = spark.read.schema(df.schema).parquet(path)
    with scratch_tables(spark, "quotations") as persist:
        parsed = df.groupBy("identity").agg(first("passages").alias("passages"))
        message_ids = with_global_row_number(
            parsed.select("identity"), ["identity"], "message_id"
        )
        parents = _find_parents(parsed.join(message_ids, "identity"), persist)
        parents = materialize(persist(_with_parents(message_ids, parents)))
    unquoted_texts = df.groupBy("identity").agg(first("text").alias("text"))
    return unquoted_texts.join(
        parents.join(_build_threads(parents), "message_id"), "identity"
    ).select(
        *("identity.forum", "identity.sent", "identity.role", "text"),
        *(
            "message_id",
            "parent_id",
            "parent_sent",
            "conversation_id",
            "depth",
            "position",
        ),
    )


def format_chat_turn(role: Column, text: Column) -> Column:
    """Format a message as ChatML, escaping special tokens. Concatenate turns by position to build a conversation."""
    role, text = (
        replace(part, lit("<|"), lit("< |"))
        for part in (coalesce(role, lit("unknown")), text)
    )
    return concat(lit("<|im_start|>"), role, lit("\n"), text, lit("<|im_end|>\n"))


def escape_quote_markers(text: Column) -> Column:
    """Escape lines that look like quotes or attributions so that `link_replies` preserves them as unquoted text."""
    return regexp_replace(_normalize_newlines(text), rf"(?m)^{NEEDS_ESCAPE}", r"\\")


def _normalize_newlines(text: Column) -> Column:
    return regexp_replace(text, r"\R", "\n")


def _strip_attributions(text: Column) -> Column:
    return regexp_replace(
        _normalize_newlines(coalesce(text, lit(""))), ATTRIBUTION_LINE, ""
    )


def _strip_quotes(text: Column) -> Column:
    unquoted = regexp_replace(text, rf"{QUOTED_LINE}|^\\{NEEDS_ESCAPE}", "")
    return btrim(regexp_replace(unquoted, r"\n{3,}", "\n\n"), lit(" \t\n"))


def _with_passages(df: DataFrame) -> DataFrame:
    """Add a `passages` array with each passage's quote `level`, `length` and hash (`words`). Level 0 is unquoted."""

    def get_quote_level(line: Column, body: Column) -> Column:
        prefix = substring(line, lit(1), octet_length(line) - octet_length(body))
        return octet_length(prefix) - octet_length(replace(prefix, lit(">")))

    def parse_block(start: Column, index: Column) -> Column:
        """Split the same-level block at `start` into passages. Blank lines end a passage; line wraps do not."""
        end = coalesce(get("firsts", index + 1), size("bodies"))
        level = get("levels", start).alias("level")
        bodies = F.slice("bodies", start + 1, end - start)
        text = array_join(
            transform(bodies, lambda body: when(body == "", "\n").otherwise(body)), " "
        )
        # Most removed characters are spaces, and a literal replace is much cheaper than a regex for those.
        unspaced = replace(regexp_replace(text, SENTENCE_END, "\n"), lit(" "))
        has_words = exists(bodies, lambda body: body.rlike(WORD_CHAR))
        symbols = regexp_replace(text, r"\s", "")
        passages = when(
            has_words, regexp_replace(unspaced, NON_WORD_CHARS, "")
        ).otherwise(symbols)
        return transform(
            array_remove(split(passages, "\n"), ""),
            lambda words: struct(
                level,
                length(words).alias("length"),
                xxhash64(lower(words)).alias("words"),
            ),
        )

    lines = df.withColumn("lines", split("text", "\n"))
    lines = lines.withColumn(
        "bodies", transform("lines", lambda line: ltrim(line, lit(QUOTE_MARKS)))
    )
    lines = lines.withColumn("levels", zip_with("lines", "bodies", get_quote_level))
    line_indices = sequence(lit(0), size("bodies") - 1)
    starts = F.filter(
        line_indices, lambda i: ~get("levels", i).eqNullSafe(get("levels", i - 1))
    )
    return lines.withColumn("firsts", starts).withColumn(
        "passages", flatten(transform("firsts", parse_block))
    )


def _find_parents(parsed: DataFrame, persist: PersistFn) -> DataFrame:
    """Return each reply's `message_id` and `parent_id`, the earlier message that best matches its quotes."""
    passages = parsed.select("message_id", "identity.forum", inline("passages"))
    # A single hash key sorts and joins much faster than a struct. Forum equality is verified afterwards.
    passages = persist(
        passages.select(
            "message_id", "level", "length", xxhash64("forum", "words").alias("passage")
        )
    )
    quotes = persist(_lowest_level_quotes(_match_quotes(passages)))
    ambiguous = quotes.filter("holders > 1")
    sources = passages.filter("level = 0").selectExpr(
        "passage", "message_id AS parent_id"
    )
    sources = persist(
        filter_by_keys(
            sources, persist(ambiguous.select("passage").distinct())
        ).distinct()
    )

    latest = quotes.withColumnRenamed("latest", "parent_id")
    unique = latest.filter("holders = 1").select("message_id", "parent_id", "length")
    baseline = persist(
        _select_best_parents(
            unique.union(_matched_quote_lengths(latest, ambiguous, sources, persist))
        )
    )

    unresolved = persist(ambiguous.join(baseline, "message_id").filter("bound > best"))
    candidates = salted_join(
        unresolved, sources, "passage", "message_id", rows_per_salt=QUOTES_PER_SALT
    )
    candidates = candidates.filter(
        "parent_id < latest AND (bound.length > best.length OR parent_id > best.parent_id)"
    )
    # A passage's only source is also its latest, so it was already fully scored in the baseline.
    scores = baseline.union(
        _select_best_parents(
            _matched_quote_lengths(candidates, ambiguous, sources, persist)
        )
    )
    return persist(
        scores.groupBy("message_id").agg(F.max("best")["parent_id"].alias("parent_id"))
    )


def _match_quotes(passages: DataFrame) -> DataFrame:
    """Return quoted passages that have an earlier source, with the source count (`holders`) and `latest` source ID.

    A message that contains a passage twice is counted twice, which costs an extra lookup but does not affect results.
    """

    def running_totals(window: WindowSpec) -> dict[str, Column]:
        return {
            "latest": F.max("latest").over(window),
            "holders": F.sum("holders").over(window),
        }

    is_source = col("level") == 0
    span = floor(col("message_id") / MESSAGES_PER_SPAN)
    df = passages.withColumns(
        {
            "span": span,
            "latest": when(is_source, col("message_id")),
            "holders": is_source.cast("long"),
        }
    )
    spans = df.groupBy("passage", "span").agg(
        F.max("latest").alias("latest"), F.sum("holders").alias("holders")
    )
    prior_spans = (
        Window.partitionBy("passage")
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each span with the totals of all prior spans, in a row that sorts before the span's messages.
    seed_rows = (
        spans.withColumns(running_totals(prior_spans))
        .filter("holders > 0")
        .withColumn("message_id", lit(0))
    )
    prior_rows = (
        Window.partitionBy("passage", "span")
        .orderBy("message_id")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    df = df.unionByName(seed_rows, allowMissingColumns=True).withColumns(
        running_totals(prior_rows)
    )
    return df.filter("level > 0 AND holders > 0")


def _lowest_level_quotes(quotes: DataFrame) -> DataFrame:
    """Keep each reply's lowest-level quotes, with an upper `bound` on the score of a source matching no rarer quote.

    At best, that source also contains every more frequent passage, so its ID is at most their minimum `latest`.
    """
    by_reply = Window.partitionBy("message_id")
    quotes = quotes.withColumn("lowest", F.min("level").over(by_reply)).filter(
        "level = lowest"
    )
    by_freq = by_reply.orderBy(desc("holders"), "passage")
    bound = struct(
        F.sum("length").over(by_freq).alias("length"),
        F.min("latest").over(by_freq).alias("parent_id"),
    )
    return quotes.select(
        "message_id", "passage", "length", "holders", "latest", bound.alias("bound")
    )


def _matched_quote_lengths(
    candidates: DataFrame, quotes: DataFrame, sources: DataFrame, persist: PersistFn
) -> DataFrame:
    """For each candidate (`message_id`, `parent_id`) pair, return the `length` of every quote found in the parent."""
    join_key = struct("parent_id", "passage").alias("holding")
    pairs = (
        candidates.select("message_id", "parent_id")
        .distinct()
        .join(quotes, "message_id")
    )
    lookups = persist(
        pairs.filter("parent_id <= latest").select("message_id", "length", join_key)
    )
    matches = salted_join(lookups, sources.select(join_key), "holding", "message_id")
    return matches.select("message_id", "holding.parent_id", "length")


def _select_best_parents(matches: DataFrame) -> DataFrame:
    """Select each reply's `best` parent by total matched `length`, breaking ties by the latest `parent_id`."""
    scores = matches.groupBy("message_id", "parent_id").agg(
        F.sum("length").alias("length")
    )
    return scores.groupBy("message_id").agg(
        F.max(struct("length", "parent_id")).alias("best")
    )


def _with_parents(message_ids: DataFrame, parents: DataFrame) -> DataFrame:
    """Add `parent_id` and `parent_sent` to the numbered messages."""
    parent_lookup = message_ids.selectExpr(
        "message_id AS parent_id", "identity AS parent"
    )
    links = lookup_join(
        parents, parent_lookup, "parent_id", "message_id"
    ).withColumnRenamed("message_id", "reply_id")
    linked = message_ids.join(
        links, expr("message_id = reply_id AND identity.forum <=> parent.forum"), "left"
    )
    return linked.selectExpr(
        "message_id", "identity", "parent_id", "parent.sent AS parent_sent"
    )


def _build_threads(parents: DataFrame) -> DataFrame:
    """Find each message's root by pointer jumping, then number the messages within each conversation."""
    depth = col("parent_id").isNotNull().cast("long")
    chains = parents.select(
        "message_id",
        coalesce("parent_id", "message_id").alias("top"),
        depth.alias("depth"),
    )
    chains = materialize(chains)
    resolved = []
    stride = 1
    # A chain shorter than the stride has reached its root and is only used for lookups from then on.
    while (pending := chains.filter(col("depth") == stride)).count():
        ancestors = reduce(DataFrame.union, resolved, chains).toDF(
            "top", "higher", "more"
        )
        resolved.append(chains.filter(col("depth") < stride))
        joined = lookup_join(pending, ancestors, "top", "message_id")
        chains = materialize(
            joined.selectExpr("message_id", "higher AS top", "depth + more AS depth")
        )
        stride *= 2
    ordered = with_global_row_number(
        reduce(DataFrame.union, resolved, chains), ["top", "depth", "message_id"]
    )
    roots = ordered.filter("depth = 0").selectExpr("top", "place AS first_place")
    threaded = lookup_join(ordered, roots, "top", "message_id")
    return threaded.selectExpr(
        "message_id",
        "top AS conversation_id",
        "depth",
        "place - first_place AS position",
    )
