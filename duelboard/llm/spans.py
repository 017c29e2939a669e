"""Cut spans of words out of documents, leaving the rest of each text as it was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The characters that part words: white space, as the passage search counts words, and all ASCII
# characters but letters and digits, as the benchmark search does.
SPACES = r"\x09-\x0D\x20"
MARKS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def merged_spans(spans: DataFrame) -> DataFrame:
    """Per document its spans (doc_id, start, end) in order, those that touch made one: cuts."""
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.filter("start < end")
        .withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("part", F.sum("apart").over(in_order))
        .groupBy("doc_id", "part")
        .agg(F.min("start").cast("int").alias("start"), F.max("end").cast("int").alias("end"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    )


def without_words(text: Column, cuts: Column, breaks: str) -> Column:
    """The text without the words whose places (from 0) lie in the cuts, and what follows each of
    them. A cut leaves a line break between the words around it."""
    # each piece is a word with the break after it; a break at the very start is one by itself
    pieces = F.split(text, f"(?<=[{breaks}])(?=[^{breaks}])")
    ahead = F.when(text.rlike(f"^[{breaks}]"), 1).otherwise(0)

    def kept(pieces: Column) -> Column:
        begins = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda x: x["end"] + ahead))
        ends = F.concat(F.transform(cuts, lambda x: x["start"] + ahead), F.array(F.size(pieces)))
        parts = F.zip_with(
            begins,
            ends,
            lambda a, b: F.btrim(F.array_join(F.slice(pieces, a + 1, F.greatest(b - a, F.lit(0))), ""), F.lit(" \t\n\r\x0b\x0c")),
        )
        return F.array_join(F.filter(parts, lambda x: x != ""), "\n")

    # a list of one, so that the text is split once and not for every part
    return F.transform(F.array(pieces), kept)[0]


def cut_words(docs: DataFrame, spans: DataFrame, breaks: str) -> DataFrame:
    """Documents without the words in the spans (doc_id, start, end); n_chars, if there is one,
    follows the text. `breaks` are the characters that part words.

    Documents without spans stay as they are, NULL texts included; those that have nothing
    left but marks and white space are dropped.
    """
    # the documents' columns stay in one struct, so none can clash with the cuts
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text")
    cut = rows.join(merged_spans(spans), F.col("doc.doc_id") == F.col("doc_id"), "left").select(
        "doc", F.when(F.col("cuts").isNotNull() & text.isNotNull(), without_words(text, F.col("cuts"), breaks)).alias("left")
    )
    cut = cut.filter(F.col("left").isNull() | F.col("left").rlike(r"[\p{L}\p{N}]"))
    new = {"text": F.col("left"), "n_chars": F.char_length("left")}
    return cut.select(
        *(
            F.when(F.col("left").isNotNull(), new[x.name].cast(x.dataType)).otherwise(F.col("doc")[x.name]).alias(x.name)
            if x.name in new
            else F.col("doc")[x.name].alias(x.name)
            for x in docs.schema
        )
    )
