"""Finding benchmark questions in documents, also when numbers, names or units were exchanged.

Texts become templates: numbers (also in words), names and units of measure turn into typed placeholders.
Windows of template words, and of the words as they are in lower case, are hash-joined between benchmark
and documents. A question counts as found where most of its windows of either kind occur close together and
the exchanged values are consistent: where question and document are laid side by side, each value of the
question stands for one value in the document throughout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.tables import written

# Units of measure that count as a slot, in lower case.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "mile", "miles", "mg", "g", "kg", "lb", "pounds",
         "ml", "l", "litres", "liters", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "cents", "dollars", "euros", "usd", "eur", "percent")
# Number words that count as a number, in lower case.
NUMBERS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve",
           "thirteen", "fourteen", "fifteen", "sixteen", "seventeen", "eighteen", "nineteen", "twenty", "thirty", "forty",
           "fifty", "sixty", "seventy", "eighty", "ninety", "hundred", "thousand", "million", "billion")
NAME_MARK = "\u0002"
# What separates words: all but letters and digits; points and commas inside a number belong to it.
BETWEEN_WORDS = rf"(?:[^\p{{L}}\p{{N}}{NAME_MARK}.,]|(?<!\p{{N}})[.,]|[.,](?!\p{{N}}))+"
SENTENCE_END = r"[.!?]+(?![\p{L}\p{N}])|[\n\r\u3002\uFF01\uFF1F]+"
BROADCAST_WINDOWS = 500_000  # benchmark windows up to this number are sent to all executors (some 30 MB)


def _words(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Words of each text: id, value (hash of every word), and kind, slot and at of every word of its template.

    Names of several words and numbers like "two hundred" are one word of the template; ``at`` is its first place
    in the text. ``slot`` is the hash of what stands there, and 0 at plain words.
    """
    # Names have one mark, and two where they follow a word without punctuation between them.
    marked = F.regexp_replace(F.col(text_column), r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}", f"{NAME_MARK}$0")
    marked = F.regexp_replace(marked, rf"{NAME_MARK}(?<=\p{{L}}\s{NAME_MARK})", NAME_MARK * 2)
    tokens = F.split(F.trim(F.regexp_replace(F.lower(marked), BETWEEN_WORDS, " ")), " ")

    def word(w: Column, i: Column) -> Column:
        bare = F.when(w.startswith(NAME_MARK), F.translate(w, NAME_MARK, "")).otherwise(w)
        number = (w < ":") & ~w.startswith(NAME_MARK) | bare.isin(*NUMBERS)
        kind = F.when(number, F.lit("\u0002number")).when(w.startswith(NAME_MARK), F.lit("\u0002name")).when(w.isin(*UNITS), F.lit("\u0002unit"))
        return F.struct(F.xxhash64(bare).alias("value"), F.xxhash64(F.coalesce(kind, w)).alias("kind"),
                        (w.startswith(NAME_MARK * 2) | w.isin(*NUMBERS)).alias("joins"), i.alias("at"))

    def slot(t: Column, i: Column) -> Column:
        end = F.coalesce(F.get("t", i + 1)["at"], F.size("value"))
        return (F.when(t["kind"] == t["value"], F.lit(0).cast("long")).when(end == t["at"] + 1, t["value"])
                .otherwise(F.xxhash64(F.slice("value", t["at"] + 1, end - t["at"]))))

    return (
        docs.select(F.col(id_column).alias("id"), F.transform(tokens, word).alias("w"))
        .select("id", F.col("w.value").alias("value"),
                F.filter("w", lambda w, i: ~(w["joins"] & F.coalesce(F.get("w", i - 1)["kind"] == w["kind"], F.lit(False)))).alias("t"))
        .select("id", "value", F.col("t.kind").alias("kind"), F.col("t.at").alias("at"), F.transform("t", slot).alias("slot"))
    )


def template_windows(docs: DataFrame, id_column: str, text_column: str, words: int, every: bool = False) -> DataFrame:
    """Windows of ``words`` words: id, pos, window (hash), slots.

    There is one for every place in the lower-case text, with null ``slots``, and one for every place in its template
    whose window has a slot, with the hash of the value at each slot and 0 at plain words. Windows without a slot are
    the same in both, and only given twice with ``every``. Any capitalised word counts as a name, as the start of a
    sentence does not tell. Texts with fewer words, null texts included, have no window.
    """
    n, values, kinds = F.size("value"), F.size("value") - words + 1, F.size("kind") - words + 1
    texts = _words(docs, id_column, text_column).select("id", "at", "slot", n.alias("n"), F.concat("value", "kind").alias("hashes"), F.concat(
        F.when(values > 0, F.sequence(F.lit(0), values - 1)).otherwise(F.array().cast("array<int>")),
        F.when(kinds > 0, F.sequence(n, n + kinds - 1)).otherwise(F.array().cast("array<int>"))).alias("places"))
    # Hashed after the explode: the places of a text then share its arrays, and slots are only cut out where a join finds the window.
    # A plain explode would first drop texts without places, and take every text apart a second time to find them.
    rows = texts.select("id", "at", "slot", "n", "hashes", F.explode_outer("places").alias("place")).where("place IS NOT NULL")
    place, own = F.col("place"), F.col("place") - F.col("n")
    if not every:
        rows = rows.where((own < 0) | reduce(Column.__or__, [F.get("slot", own + k) != 0 for k in range(words)]))
    return rows.select("id", F.when(own < 0, place).otherwise(F.get("at", own)).alias("pos"),
                       F.xxhash64(*[F.get("hashes", place + k) for k in range(words)]).alias("window"),
                       F.when(own >= 0, F.slice("slot", own + 1, words)).alias("slots"))


def _item_windows(benchmark: DataFrame, words: int) -> DataFrame:
    """Windows of each item: item_id, item_pos, window, whether it counts as template and as verbatim, item_slots.

    Templates with more slots than plain words are left out, as they say too little.
    """
    rows = template_windows(benchmark, "item_id", "text", words, every=True).select(F.col("id").alias("item_id"), F.col("pos").alias("item_pos"), "window", "slots")
    telling = F.size(F.filter("slots", lambda v: v != 0)) * 2 <= words
    return rows.where(F.col("slots").isNull() | telling).groupBy("item_id", "item_pos", "window").agg(
        F.bool_or(F.col("slots").isNotNull()).alias("template"), F.bool_or(F.col("slots").isNull()).alias("verbatim"),
        F.coalesce(F.max("slots"), F.array().cast("array<long>")).alias("item_slots"))


def _sentence_starts(benchmark: DataFrame) -> DataFrame:
    """Hashes of each item's words that are capitalised, but never inside a sentence: item_id, starts."""
    word = r"(\p{Lu}\p{Ll}[\p{L}\p{N}]*)"
    capitalised = F.regexp_extract_all("text", F.lit(rf"(?<![\p{{L}}\p{{N}}]){word}"), F.lit(1))
    names = F.regexp_extract_all("text", F.lit(rf"(?<=[\p{{Ll}}\p{{N}},;:])[\s\p{{Z}}]+{word}"), F.lit(1))
    return benchmark.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list(
        F.transform(F.array_except(capitalised, names), lambda w: F.xxhash64(F.lower(w)))))).alias("starts"))


def _value_pairs(found: DataFrame, words: int) -> DataFrame:
    """Per stretch its share and ``pairs``: each value (a) of an item with what stands for it in the document (b).

    Phrases may repeat in an item. A place in the item therefore goes with the one in the document that fits the
    stretch's most frequent shift best, and the other way round; places off by more than a window tell nothing.
    """
    stretch = ["doc_id", "item_id", "stretch"]
    places = found.select(*stretch, "share", "shift", F.explode("places").alias("p")).select(*stretch, "share", "shift", "p.item_pos", "p.pos", "p.pairs")
    places = places.withColumn("off", F.abs(F.col("pos") - F.col("item_pos") - F.col("shift"))).where(F.col("off") <= words)
    for one, other in (("item_pos", "pos"), ("pos", "item_pos")):
        fit = F.struct("off", other)
        places = places.withColumn(f"best_{other}", F.min(fit).over(Window.partitionBy(*stretch, one)) == fit)
    return places.where("best_pos and best_item_pos").groupBy(*stretch, "share").agg(F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, share, exchanged.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A row says that at least ``share`` of the
    item's windows, as templates or in lower case, occur in the document within one stretch as long as the item,
    with consistent slots; ``exchanged`` is the number of slot values that differ from the item's. Words that
    only start sentences in the item need not be consistent. Items with fewer than ``words`` words are found where
    a sentence or line of the document is the item, in any case. Items without a word are never found; repeated
    items and documents count once per id.
    """
    items = _item_windows(benchmark, words)
    lengths = items.groupBy("item_id").agg(
        F.size(F.collect_set(F.when(F.col("template"), F.col("window")))).alias("templates"),
        F.size(F.collect_set(F.when(F.col("verbatim"), F.col("window")))).alias("verbatims"), (F.max("item_pos") + words).alias("length"))
    items = items.join(lengths, "item_id")
    if items.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    pairs = F.filter(F.zip_with("item_slots", F.coalesce("slots", "item_slots"), lambda a, b: F.struct(a.alias("a"), b.alias("b"))), lambda p: p["a"] != 0)
    shift = F.col("pos") - F.col("item_pos")
    stretch = F.array(F.floor(shift / F.col("length")) * 2, F.floor((shift + F.floor(F.col("length") / 2)) / F.col("length")) * 2 + 1)
    hits = (
        template_windows(docs, "doc_id", "text", words).join(items, "window")
        .select(F.col("id").alias("doc_id"), "item_id", "templates", "verbatims", shift.alias("shift"), F.explode(stretch).alias("stretch"),
                F.struct("item_pos", "pos", "window", "template", "verbatim", pairs.alias("pairs")).alias("place"))
    )

    def part(kind: str, of: str) -> Column:
        return F.size(F.array_distinct(F.transform(F.filter("places", lambda p: p[kind]), lambda p: p["window"]))) / F.nullif(F.col(of), F.lit(0))

    found = (
        hits.groupBy("doc_id", "item_id", "stretch")
        .agg(F.first("templates").alias("templates"), F.first("verbatims").alias("verbatims"),
             F.mode("shift", True).alias("shift"), F.collect_set("place").alias("places"))
        .withColumn("share", F.greatest(part("template", "templates"), part("verbatim", "verbatims")))
        .where(F.col("share") >= share)
    )
    found = _value_pairs(written(found, "leaks"), words).join(_sentence_starts(benchmark), "item_id")
    sure = F.array_except(F.transform("pairs", lambda p: p["a"]), "starts")
    found = found.where(F.size(F.filter("pairs", lambda p: ~F.array_contains("starts", p["a"]))) == F.size(sure))
    exchanged = F.size(F.array_distinct(F.transform(F.filter("pairs", lambda p: p["a"] != p["b"]), lambda p: p["a"]))).cast("long")
    found = found.select("doc_id", "item_id", "share", exchanged.alias("exchanged"))
    short = _sentences(benchmark, "item_id", whole=True).where(F.col("words") < words)
    if not short.isEmpty():
        found = found.unionByName(_sentences(docs, "doc_id").where(F.col("words") < words).join(short, ["sentence", "words"])
                                  .select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(0).cast("long").alias("exchanged")))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min("exchanged").alias("exchanged"))


def _sentences(docs: DataFrame, id_column: str, whole: bool = False) -> DataFrame:
    """Sentences and lines of each text, or the ``whole`` text: the id, words (their number) and sentence (hash)."""
    texts = F.array("text") if whole else F.split("text", SENTENCE_END)
    plain = F.trim(F.regexp_replace(F.lower("part"), BETWEEN_WORDS, " "))
    return (docs.select(id_column, F.explode(texts).alias("part")).select(id_column, plain.alias("part")).where("part != ''")
            .select(id_column, F.size(F.split("part", " ")).alias("words"), F.xxhash64("part").alias("sentence")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item.

    A row goes by its id and text together, so another text under the same id stays.
    """
    def row(text: Column, doc_id: Column) -> Column:
        return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text"))

    leaks = find_leaks(docs.select(row(F.col("text"), F.col("doc_id")).alias("doc_id"), "text"), benchmark, words, share)
    leaks = leaks.select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, row(docs["text"], docs["doc_id"]) == leaks["leak"], "left_anti")
