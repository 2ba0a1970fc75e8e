"""Parse nested ``>`` quotes in messages using built-in Spark expressions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.text import WHITESPACE, array_indices, text_or_empty

_QUOTE_PREFIX_CHARS = " \t>"
_IRREGULAR_WHITESPACE = ("  ", "\t", "\x0b", "\x0c", "\r")
_ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|schrieb|a écrit|escribió)\s?:\s*$"


def strip_quoted_text(messages: DataFrame) -> DataFrame:
    """Remove quoted lines and their attribution lines from ``text``."""
    return _with_lines(messages).withColumn("text", _unquoted_text()).drop("lines")


def with_passages(messages: DataFrame) -> DataFrame:
    """Like :func:`strip_quoted_text`, but also add ``passages``: the paragraphs at each quote depth.

    Each passage has a ``depth`` (0 for unquoted text), a length in ``chars``, and a ``hash``
    that ignores case and line wrapping. Its ``context`` is the hash of the passage it replies to,
    taken as the first passage one level deeper, or null if there is none.
    """
    lines = F.col("lines")
    starts = F.col("starts")
    passages = F.col("passages")

    def is_passage_start(index: Column) -> Column:
        prev_line = F.get(lines, index - 1)
        line = F.get(lines, index)
        return (
            (index == 0)
            | (prev_line["depth"] != line["depth"])
            | (prev_line["body"] == "")
        )

    def build_passage(start: Column, passage_index: Column) -> Column:
        last = F.coalesce(F.get(starts, passage_index + 1), F.size(lines)) - 1
        bodies = F.transform(
            F.sequence(start, last),
            lambda i: F.when(~F.get(lines, i)["introduces"], F.get(lines, i)["body"]),
        )
        text = F.trim(F.concat_ws(" ", bodies))
        return F.struct(F.get(lines, start)["depth"].alias("depth"), text.alias("text"))

    def normalize_passage(passage: Column) -> Column:
        return passage.withField(
            "text", F.lower(_normalize_whitespace(passage["text"]))
        )

    def hash_passage(passage: Column) -> Column:
        return F.struct(
            passage["depth"].alias("depth"),
            F.length(passage["text"]).alias("chars"),
            F.xxhash64(passage["text"]).alias("hash"),
        )

    def with_context(passage: Column) -> Column:
        return passage.withField(
            "context", F.try_element_at("openings", passage["depth"] + 1)
        )

    non_empty_passages = F.filter(
        F.transform(starts, build_passage), lambda passage: passage["text"] != ""
    )
    depths = F.array_distinct(passages["depth"])
    first_indices = F.transform(
        depths, lambda depth: F.array_position(passages["depth"], depth) - 1
    )
    first_hash_by_depth = F.map_from_arrays(
        depths, F.transform(first_indices, lambda i: passages[i]["hash"])
    )
    df = _with_lines(messages).withColumn(
        "starts", F.filter(array_indices(lines), is_passage_start)
    )
    hashed_passages = F.transform(
        F.transform(non_empty_passages, normalize_passage), hash_passage
    )
    df = df.withColumns({"passages": hashed_passages, "text": _unquoted_text()})
    # Wrapping the map in explode makes Spark build it once per message instead of once per passage.
    df = df.select("*", F.explode(F.array(first_hash_by_depth)).alias("openings"))
    df = df.withColumn("passages", F.transform(passages, with_context))
    return df.drop("lines", "starts", "openings")


def _normalize_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to one space. Most texts are unaffected and skip the regex."""
    has_irregular_whitespace = reduce(or_, map(text.contains, _IRREGULAR_WHITESPACE))
    return F.when(
        has_irregular_whitespace, F.regexp_replace(text, r"\s+", " ")
    ).otherwise(text)


def _unquoted_text() -> Column:
    unquoted_lines = F.filter(
        "lines", lambda line: (line["depth"] == 0) & ~line["introduces"]
    )
    return F.btrim(F.concat_ws("\n", unquoted_lines["raw"]), F.lit(WHITESPACE))


def _with_lines(messages: DataFrame) -> DataFrame:
    """Add ``lines``, each with its ``raw`` text, quote ``depth`` and ``body`` without the prefix.

    ``introduces`` flags an attribution line, such as "Ann wrote:", that is followed by a deeper
    quote within two lines.
    """

    def parse_line(raw: Column) -> Column:
        unprefixed = F.ltrim(raw, F.lit(_QUOTE_PREFIX_CHARS))
        prefix = F.left(raw, F.octet_length(raw) - F.octet_length(unprefixed))
        depth = F.octet_length(prefix) - F.octet_length(F.replace(prefix, F.lit(">")))
        body = F.btrim(unprefixed, F.lit(WHITESPACE))
        return F.struct(raw.alias("raw"), depth.alias("depth"), body.alias("body"))

    def flag_attribution(line: Column, index: Column) -> Column:
        next_line = F.get("lines", index + 1)
        line_after_next = F.get("lines", index + 2)
        next_depth = F.when(
            next_line["body"] == "", line_after_next["depth"]
        ).otherwise(next_line["depth"])
        precedes_quote = F.coalesce(next_depth > line["depth"], F.lit(False))
        return line.withField(
            "introduces", precedes_quote & line["body"].rlike(_ATTRIBUTION_PATTERN)
        )

    raw_lines = F.split(F.replace(text_or_empty(), F.lit("\r\n"), F.lit("\n")), "\n")
    df = messages.withColumn("lines", F.transform(raw_lines, parse_line))
    return df.withColumn("lines", F.transform("lines", flag_attribution))
