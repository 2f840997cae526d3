"""Removal of passages that repeat anywhere in a corpus.

Texts are cut into chunks of lines where their content says so. A rolling hash
over the hashes of every two neighbouring lines is counted in the whole corpus.
Lines whose pair repeats belong together; a border lies where pairs stop
repeating, and where a pair repeats less often than the one next to it. Where a
few lines follow each other over and over, the pair of least hash among them is
a border each time. So a passage is the same chunk wherever it stands, whatever
surrounds it and however far other text has shifted it.

Chunks do not overlap. One that occurs again, by hash and then byte by byte, is
removed except for its first place in the corpus, where it stays whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Places in which a pair must return to be part of a cycle: twice as many as lines.
_CYCLE = 16


def _links(texts: DataFrame, long_line: int) -> DataFrame:
    """(id, at, hash) of every two neighbouring lines and every long line.

    Line i (from 0) stands at 2i, and the pair of it and the next one at 2i + 1.
    """
    hashes = F.transform("lines", lambda line: F.xxhash64(line))
    pair = F.transform("hashes", lambda h, i: F.when(i + 1 < F.size("hashes"), F.struct((2 * i + 1).alias("at"), F.xxhash64(h, F.get("hashes", i + 1)).alias("hash"))))
    alone = F.transform("lines", lambda line, i: F.when(F.char_length(line) >= long_line, F.struct((2 * i).alias("at"), F.xxhash64(line, F.lit(1)).alias("hash"))))
    split = texts.select("id", F.split("text", "\n").alias("lines")).withColumn("hashes", hashes)
    return split.select("id", F.explode(F.concat(pair, alone)).alias("link")).where("link IS NOT NULL").select("id", "link.*")


def find_chunks(texts: DataFrame, long_line: int) -> DataFrame:
    """(id, first, last, hash): the chunks of lines (from 0) of every text (id, text) that may stand elsewhere too.

    Of a line that borders cut off on both sides, the hash covers a neighbour
    too, so that a short common line is no repetition by itself.
    """
    links = _links(texts, long_line)
    counts = links.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    by_place = Window.partitionBy("id").orderBy("at")
    is_line = F.col("at") % 2 == 0
    # Whole places away: 1 is a line of the pair, 2 the next pair.
    held = links.join(counts, "hash").withColumn("kept", is_line | (F.col("n") >= F.max("n").over(by_place.rangeBetween(-2, 2))))
    same = Window.partitionBy("id", "hash").orderBy("at")
    returns = F.least(F.col("at") - F.lag("at").over(same), F.lead("at").over(same) - F.col("at")) <= _CYCLE
    held = held.withColumn("cycle", F.when(~is_line & returns, F.col("hash")))
    turns = F.col("cycle") == F.min("cycle").over(by_place.rangeBetween(-_CYCLE, _CYCLE))
    held = held.withColumn("kept", F.col("kept") & ~F.coalesce(turns, F.lit(False)))
    held = held.withColumn("before", F.max("kept").over(by_place.rangeBetween(-2, -1))).withColumn("after", F.max("kept").over(by_place.rangeBetween(1, 2)))

    kept = held.where("kept")
    gap = F.col("at") - F.lag("at").over(by_place)
    goes_on = (gap == 1) | ((gap == 2) & ~is_line)
    runs = kept.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(by_place))
    first = F.floor(F.min("at") / 2)
    content = F.sort_array(F.collect_list(F.struct("at", "hash")))
    chunks = runs.groupBy("id", "run").agg(first.alias("first"), F.floor((F.max("at") + 1) / 2).alias("last"), content.alias("content"))
    whole = chunks.select("id", "first", "last", F.xxhash64(F.transform("content", lambda c: F.struct(c["at"] - 2 * F.col("first"), c["hash"]))).alias("hash"))

    cut = held.where("NOT kept")
    left = cut.where("NOT coalesce(before, false)").select("id", F.floor(F.col("at") / 2).alias("first"), F.xxhash64("hash", F.lit("left")).alias("hash"))
    right = cut.where("NOT coalesce(after, false)").select("id", F.floor((F.col("at") + 1) / 2).alias("first"), F.xxhash64("hash", F.lit("right")).alias("hash"))
    single = left.union(right).groupBy("id", "first").agg(F.min("hash").alias("hash")).select("id", "first", F.col("first").alias("last"), "hash")
    return whole.union(single)


def _runs(gone: Column) -> Column:
    """(start, stop) of every run of consecutive numbers in a sorted array."""
    starts = F.filter(gone, lambda x, i: (i == 0) | (F.get(gone, i - 1) != x - 1))
    stops = F.filter(gone, lambda x, i: (i == F.size(gone) - 1) | (F.get(gone, i + 1) != x + 1))
    return F.arrays_zip(starts.alias("start"), stops.alias("stop"))


def repeated_places(texts: DataFrame, long_line: int) -> DataFrame:
    """(id, first, last): every chunk that an earlier place in the corpus holds already, byte for byte."""
    chunks = find_chunks(texts, long_line)
    firsts = chunks.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("id", "first")).alias("origin")).where("n > 1").select("hash", "origin")
    places = chunks.join(firsts, "hash").withColumn("is_origin", F.struct("id", "first") == F.col("origin")).drop("origin")
    by_text = places.groupBy("id").agg(F.collect_list(F.struct("first", "last", "hash", "is_origin")).alias("places"))
    read = texts.join(by_text, "id").select("id", F.split("text", "\n").alias("lines"), "places")
    content = F.transform("places", lambda p: p.withField("content", F.array_join(F.slice("lines", (p["first"] + 1).cast("int"), (p["last"] - p["first"] + 1).cast("int")), "\n")))
    found = read.select("id", F.explode(content).alias("p")).select("id", "p.*")
    origins = found.where("is_origin").select("hash", F.col("content").alias("original"))
    return found.where("NOT is_origin").join(origins, "hash").where("content = original").select("id", "first", "last")


def remove_repeated_chunks(docs: DataFrame, long_line: int = 200, least_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with repeated passages cut from the text column, and `removed_lines`.

    A passage is two lines or more, or one line of `long_line` characters. One
    of fewer than `least_chars` characters besides spaces at the ends of its
    lines is layout, such as blank lines or closing brackets, and stays. The
    place with the smallest id, then the earliest line, keeps its lines.
    Ids must be unique; a row with a null id is returned as it is, and so is a
    null or empty text. A text of which nothing is left is empty. All other
    columns stay, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    lines = F.flatten(F.collect_list(F.sequence(F.col("first") + 1, F.col("last") + 1)))
    gone = repeated_places(texts, long_line).groupBy("id").agg(F.array_sort(F.array_distinct(lines)).alias("gone"))
    runs = gone.select("id", _runs(F.transform("gone", lambda x: x.cast("int"))).alias("runs"))

    def is_passage(run: Column) -> Column:
        own = F.slice("lines", run["start"], run["stop"] - run["start"] + 1)
        return F.char_length(F.array_join(F.transform(own, F.trim), "")) >= least_chars

    def before(i: Column) -> Column:
        """The lines between cut number `i` and the one before it."""
        start = F.coalesce(F.get("cuts", i - 1)["stop"], F.lit(0)) + 1
        return F.slice("lines", start, F.coalesce(F.get("cuts", i)["start"], F.size("lines") + 1) - start)

    rows = docs.select(F.struct("*").alias("row")).withColumn("id", F.col("row")[id_col])
    found = rows.join(runs, "id", "left").withColumn("lines", F.when(F.col("runs").isNotNull(), F.split(F.col("row")[text_col], "\n")))
    cut = found.withColumn("cuts", F.filter("runs", is_passage))
    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("cuts")), before)), "\n")
    removed = F.aggregate("cuts", F.lit(0), lambda n, c: n + c["stop"] - c["start"] + 1)
    columns = [F.when(F.size("cuts") > 0, kept).otherwise(F.col("row")[c]).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return cut.select(*columns, F.coalesce(removed, F.lit(0)).alias("removed_lines"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """`documents` without the passages that an earlier document, or the same one, holds already."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_chunks(docs)
