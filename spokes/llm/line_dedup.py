"""Line dedup: runs of lines that stand in the corpus before are removed.

All texts together are one sequence of lines, in order of id and line. A run that stands at an earlier
place too is a later copy, if it is long enough: by its lines or by its words, all lines counted together.

1. Lines that stand only once end every repeated run, so they are left out. The others are numbered in sorted order.
2. The suffix array is sorted by prefix doubling: two neighbouring ranks of n lines make a pair, and the
   sorted pairs give the ranks of 2n lines. A rank is the place in the array at which the suffixes with this prefix
   begin, so equal ranks are an interval with a common prefix of that length.
3. Prefixes of any other length are two overlapping ones of the next shorter rank. In each interval all suffixes but the
   one that stands first in the corpus begin a later copy, and its lines go.

Doubling ends at ``min_lines``, where each run is long enough: longer repeats consist of overlapping
shorter ones, which remove the same lines. The shortest ones do: runs that are long enough, but no longer so without
their first line or without their last one. Each line of a longer copy lies in such a run of the copy: in the one that
begins with the copy, or else in the one that ends with this line.

All of it is DataFrame work: no step gathers an interval, however many copies it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.operators.running import running
from spokes.session import stored

#: A repeated run goes if it has so many lines or so many words; shorter ones repeat by chance.
MIN_LINES = 3
MIN_WORDS = 8
#: A single line of so many characters goes too: not all scripts part words by spaces.
LONG_LINE = 200

#: A line goes with the blank lines after it, so that lines joined by line feeds give back the text.
_LINE_BREAK = r"\n(?=[^\S\n]*\S)"
_BLANKS = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(text, _LINE_BREAK)


def repeated_runs(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_lines: int = MIN_LINES, long_line: int = LONG_LINE, min_words: int = MIN_WORDS
) -> DataFrame:
    """Rows (id, text_hash, first_line, last_line): maximal runs of lines that repeat earlier ones.

    A run is a later copy if each of its lines lies in lines in a row that stand at an earlier place too, in the same
    text or another one, and that are ``min_lines`` lines or have ``min_words`` words together. A single line of
    ``long_line`` characters is enough. Where a run overlaps its own copy (one line over and over), its first
    period stays. Words are parted by white space. White space around a line doesn't count; blank lines
    belong to the line before.
    """
    text = F.col(text_column)
    line = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(_lines(text)).alias("line", "words"))
    line = line.withColumn("words", F.btrim("words", F.lit(_BLANKS))).filter("words <> ''")
    # Written out, so that the texts are read and split once.
    lines = stored(line.select(
        "id", "text_hash", "line", F.xxhash64("words").alias("key"), F.hash("words").alias("key2"), F.length("words").alias("size"),
        F.size(F.split("words", r"\s+")).alias("n_words"),
    ))
    suffixes, length = _numbered(lines), 1
    while 2 * length <= min_lines:
        suffixes, length = _doubled(stored(suffixes), length), 2 * length
    prefixes = stored(_prefixes(suffixes, min_lines, long_line, min_words))
    interval, place = ["n_lines", "rank", "last_rank"], F.struct("id", "text_hash", "line")
    shared = prefixes.groupBy(*interval).agg(F.count("*").alias("n"), F.min(place).alias("first")).filter("n > 1").drop("n")
    # Written out too, so that both sides of the join are dealt anew and an interval with many copies can be split.
    copies = prefixes.join(stored(shared), interval).filter(~place.eqNullSafe(F.col("first")))
    later = copies.select("id", "text_hash", F.explode(F.sequence("line", F.col("line") + F.col("n_lines") - 1)).alias("line")).distinct()
    in_text = Window.partitionBy("id", "text_hash").orderBy("line")
    runs = later.withColumn("run", F.col("line") - F.row_number().over(in_text))
    return runs.groupBy("id", "text_hash", "run").agg(F.min("line").alias("first_line"), F.max("line").alias("last_line")).drop("run")


def _numbered(lines: DataFrame) -> DataFrame:
    """The lines that stand more than once, with ``rank1``: their place among all of these, sorted."""
    line = ["key", "key2", "size"]
    repeated = lines.groupBy(*line).agg(F.count("*").alias("n")).filter("n > 1")
    ranks = running(repeated, [], line, sums={"rank1": "n"}, before=True).drop("n")
    return lines.join(ranks, line).select("id", "text_hash", "line", "size", "n_words", "rank1")


def _ahead(column: str, lines: int) -> Column:
    """The value of the line so many lines on in the same text; null if it is not there."""
    return F.first(column).over(Window.partitionBy("id", "text_hash").orderBy("line").rangeBetween(lines, lines))


def _doubled(suffixes: DataFrame, length: int) -> DataFrame:
    """Add the rank by twice as many lines; null where such a prefix stands only once."""
    pair = [f"rank{length}", "next"]
    suffixes = suffixes.withColumn("next", _ahead(pair[0], length))
    repeated = suffixes.dropna(subset=pair).groupBy(*pair).agg(F.count("*").alias("n")).filter("n > 1")
    ranks = running(repeated, [], pair, sums={f"rank{2 * length}": "n"}, before=True).drop("n")
    return suffixes.join(ranks, pair, "left").drop("next")


def _prefixes(suffixes: DataFrame, min_lines: int, long_line: int, min_words: int) -> DataFrame:
    """Rows (id, text_hash, line, n_lines, rank, last_rank): the shortest runs that are long enough, from their first line on."""
    ahead = [_ahead("n_words", k).alias(f"words{k}") for k in range(min_lines)]
    length = lambda n: 1 << (n.bit_length() - 1)
    last = {n: _ahead(f"rank{length(n)}", n - length(n)).alias(f"last{n}") for n in range(1, min_lines + 1)}
    suffixes = suffixes.select("*", *ahead, *last.values())
    runs = []
    for n in last:
        words = sum((F.col(f"words{k}") for k in range(1, n)), F.col("words0"))
        enough = F.lit(n == min_lines) | (words >= min_words) | (F.lit(n == 1) & (F.col("size") >= long_line))
        shortest = (words - F.greatest("words0", f"words{n - 1}") < min_words) if n > 1 else F.lit(True)
        rank, last_rank = F.col(f"rank{length(n)}"), F.col(f"last{n}")
        run = F.struct(F.lit(n).alias("n_lines"), rank.alias("rank"), last_rank.alias("last_rank"))
        runs.append(F.when(rank.isNotNull() & last_rank.isNotNull() & enough & shortest, run))
    return suffixes.select("id", "text_hash", "line", F.explode(F.array_compact(F.array(*runs))).alias("run")).select("id", "text_hash", "line", "run.*")


def drop_repeated_runs(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_lines: int = MIN_LINES,
    long_line: int = LONG_LINE,
    runs_column: str = "removed_runs",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """The documents without later copies of repeated line runs.

    The text loses those lines; ``runs_column`` lists them as (first_line, last_line), counted from 0 in the
    original text, and replaces a column of that name. It is null where nothing was removed, and
    such a text stays as it was, be it null, empty or blank. Rows that repeat both id and text are treated
    alike. All other columns are kept.
    """
    runs = repeated_runs(documents, id_column, text_column, min_lines, long_line, min_words)
    by_text = runs.groupBy("id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("runs"))
    found = documents.alias("d").join(
        by_text.alias("r"), F.col(f"d.{id_column}").eqNullSafe(F.col("r.id")) & (F.xxhash64(f"d.{text_column}") == F.col("r.text_hash")), "left"
    )
    text, runs = F.col(f"d.{text_column}"), F.col("r.runs")
    # What lies between two runs, before the first and after the last.
    after = lambda k: F.coalesce(F.get(runs, k - 1)["last_line"] + 1, F.lit(0))
    until = lambda k: F.coalesce(F.get(runs, k)["first_line"], F.size(_lines(text)))
    between = F.transform(F.sequence(F.lit(0), F.size(runs)), lambda k: F.slice(_lines(text), after(k) + 1, until(k) - after(k)))
    kept = F.when(runs.isNull(), text).otherwise(F.array_join(F.flatten(between), "\n"))
    columns = [kept.alias(c) if c == text_column else F.col(f"d.{c}") for c in documents.columns if c != runs_column]
    return found.select(*columns, runs.alias(runs_column))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated line runs, and which lines went."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_runs(documents.select("doc_id", "text"))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents without repeated line runs; those of which nothing is left go.

    Null and empty texts stay, as nothing was removed from them. Rows that repeat both id and text are treated alike. A
    column ``_removed_runs`` is not kept.
    """
    left = drop_repeated_runs(documents, runs_column="_removed_runs")
    kept = F.col("_removed_runs").isNull() | (F.btrim("text", F.lit(_BLANKS)) != "")
    return left.filter(kept).select(*[c for c in documents.columns if c != "_removed_runs"])
