"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_path

#: ASCII white space, as the corpus jobs split words.
SPACE = r"[\x20\x09-\x0D]+"


#: Rows that a Python worker gets at once. Texts are long, so Spark's default of 10,000
#: would fill the workers' memory.
BATCH_ROWS = 1000
#: Tables of up to this many groups are broadcast; Spark joins larger ones by shuffle.
BROADCAST_GROUPS = 100_000


def small_batches(docs: DataFrame) -> None:
    """Lower the session's Arrow batch size to ``BATCH_ROWS`` for work on whole texts."""
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_rows(docs: DataFrame, **needed: Column) -> DataFrame:
    """``docs`` as one struct column ``row`` beside the ``needed`` ones, so that no names clash."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       *[column.alias(name) for name, column in needed.items()])


def to_all(few: DataFrame) -> DataFrame:
    """``few``, a stored table, marked for broadcast while it has at most ``BROADCAST_GROUPS`` rows."""
    return F.broadcast(few) if few.count() <= BROADCAST_GROUPS else few


def drop_marked(docs: DataFrame, id_col: str, content: Column, marked: DataFrame) -> DataFrame:
    """``docs`` without the rows named in ``marked``, a stored table (id, content, tied).

    Of the rows that a ``tied`` entry names, one stays. A small table of marks is
    broadcast, so that texts are shuffled only when many rows have to go.
    """
    rows = as_rows(docs, id=F.col(id_col).cast("long"), content=content)

    def named(marks: DataFrame) -> tuple[DataFrame, Column]:
        marks = marks.select(F.col("id").alias("of_id"), F.col("content").alias("of_content"))
        return marks, F.expr("id <=> of_id AND content = of_content")

    marked = to_all(marked)
    kept = rows.join(*named(marked), "left_anti").select("row.*")
    tied = marked.where("tied")
    if tied.isEmpty():
        return kept
    return kept.unionByName(rows.join(*named(tied), "left_semi").dropDuplicates(["id", "content"]).select("row.*"))
