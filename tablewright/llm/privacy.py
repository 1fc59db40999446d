"""Personal data, and the words beside it that would give it away.

Patterns find addresses and numbers. What remains can still tell whom they belong to: a
surname next to a phone number, say. How much a word tells is measured over the corpus. Its
pointwise mutual information with a number or address, as a share of the information in that
entity, is 1 for a word that stands nowhere else and near 0 for one that stands everywhere.
Words above the thresholds are generalised or removed along with the data itself, wherever they
stand in a text that holds the entity. All of it runs as column expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tablewright.runtime import materialize

#: What each kind looks like. The guards before a match and the possessive repeats (++) keep
#: long runs of letters or digits from being read again from each of their characters.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Characters on each side of an entity in which revealing words are looked for.
CONTEXT = 40

#: What words consist of; marks belong to the letters before them.
IN_WORD = r"\p{L}\p{M}\p{N}"
NOT_A_WORD = f"[^{IN_WORD}]+"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def add(total, n):
        digit = F.substring(digits, -n, F.lit(1)).cast("int") * (2 - n % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


#: Entries put together before they join those before them, so that adding one needn't copy all.
GATHERED_AT_ONCE = 256

#: Characters in each part of a text, so that reading near its end needn't start from the front.
PART = 4096


def _gather(count: Column, one: Callable[[Column, Column], Column], entries: str) -> Column:
    """An array of ``count`` entries (of the SQL type ``entries``), made one after another.

    ``one`` takes a position in the text, ``at``, and an entry's number, and returns the struct of the next
    position, ``at``, and the entry, ``made``."""
    none = F.expr(f"struct(0 as at, cast(array() as array<{entries}>) as made)")

    def add(state, n):
        return F.transform(F.array(one(state["at"], n)), lambda new: F.struct(new["at"].alias("at"), F.concat(state["made"], F.array(new["made"])).alias("made")))[0]

    def some(state, first):
        block = F.aggregate(F.sequence(first, F.least(first + GATHERED_AT_ONCE, count) - 1), F.struct(state["at"].alias("at"), none["made"].alias("made")), add)
        return F.transform(F.array(block), lambda b: F.struct(b["at"].alias("at"), F.concat(state["made"], b["made"]).alias("made")))[0]

    blocks = F.sequence(F.lit(0), count - 1, F.lit(GATHERED_AT_ONCE))
    return F.when(count > 0, F.aggregate(blocks, none, some, lambda state: state["made"])).otherwise(none["made"])


def _spans(between: Column, found: Column, kind: Column) -> Column:
    """Places of all matches in characters, from the lengths of the matches and of what lies between.

    ``between`` and ``found`` must be columns, not calls: they are looked up for every match."""
    def place(at, n):
        start = at + F.length(F.get(between, n))
        end = start + F.length(F.get(found, n))
        return F.struct(end.alias("at"), F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"), F.get(found, n).alias("value")).alias("made"))

    return _gather(F.size(found), place, "struct<start:int,end:int,kind:string,value:string>")


def _parts(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))


def _between(parts: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` (exclusive) of a text in ``_parts``."""
    first = F.floor(start / PART).cast("int")
    near = F.array_join(F.slice(parts, first + 1, F.greatest(F.floor((end - 1) / PART).cast("int") - first + 1, F.lit(0))), "")
    return F.substring(near, start - first * PART + 1, F.greatest(end - start, F.lit(0)))


def with_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row_`` (all columns), ``text_`` and, per kind, the array of spans that the patterns find.

    Spans have ``start``, ``end`` (characters, end exclusive), ``kind`` and ``value``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row_"), text.alias("text_"))
    sign = {"email": "@", "phone": "+", "ip": "."}
    seen = {k: F.contains("text_", F.lit(sign[k])) if k in sign else F.lit(True) for k in PATTERNS}
    none = F.array().cast("array<string>")
    parts = [F.when(seen[k], part).otherwise(none).alias(f"{name}_{k}") for k, p in PATTERNS.items()
             for name, part in (("found", F.regexp_extract_all("text_", F.lit(p), 0)), ("between", F.split("text_", p, -1)))]
    rows = rows.select("*", F.inline(F.array(F.struct(*parts))))

    def places(kind: str) -> Column:
        spans = _spans(F.col(f"between_{kind}"), F.col(f"found_{kind}"), F.lit(kind))
        return F.filter(spans, lambda s: _valid(kind, s["value"])).alias(kind)

    return rows.select("row_", "text_", F.inline(F.array(F.struct(*map(places, PATTERNS)))))


def _words_beside(span: Column) -> Column:
    """The words that lie whole within ``CONTEXT`` characters before or after a span, in lower case."""
    size = CONTEXT + 1  # one more character shows whether the outermost word is whole
    start, end = span["start"], span["end"]
    before = F.lpad(_between(F.col("parts_"), F.greatest(start - size, F.lit(0)), start), size, " ")
    after = F.rpad(_between(F.col("parts_"), end, end + size), size, " ")
    whole = F.concat(F.regexp_replace(before, f"^[{IN_WORD}]+", ""), F.lit(" "), F.regexp_replace(after, f"[{IN_WORD}]+$", ""))
    return F.array_distinct(F.split(F.lower(whole), NOT_A_WORD))


def texts_with_entities(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every different text that holds personal data: its ``text_key``, ``text_``, how many ``copies`` there are, and
    ``beside``, its entities with the words near them."""
    all_spans = F.concat(*PATTERNS)
    beside = F.transform(all_spans, lambda s: F.struct(F.concat_ws(":", s["kind"], s["value"]).alias("entity"), _words_beside(s).alias("words")))
    texts = with_personal_data(docs, text_col).where(F.size(all_spans) > 0).select("*", F.inline(F.array(F.struct(_parts(F.col("text_")).alias("parts_")))))
    return materialize(texts.select(*text_key("text_"), "text_", beside.alias("beside")).groupBy("text_hash", "text_length")
                       .agg(F.count("*").alias("copies"), F.any_value("beside").alias("beside"), F.any_value("text_").alias("text_")))


def revealing_words(docs: DataFrame, texts: DataFrame, generalise_at: float = 0.7, remove_at: float = 0.95, min_texts: int = 2,
                    text_col: str = "text") -> DataFrame:
    """Words near personal data that disclose it, by text: ``text_hash``, ``text_length``, ``word`` (in lower
    case) and ``removed``, whether it tells so much that nothing may stand in its place.

    ``texts`` are the ``texts_with_entities`` of ``docs``. A word's disclosure of an entity is
    log(N n(w,e) / (n(w) n(e))) / log(N / n(e)), with n counting documents among all N. Every word with a
    letter within ``CONTEXT`` characters of the entity is weighed. It must stand there in ``min_texts``
    different texts, so that one chance meeting proves nothing.
    """
    words = (texts.select("text_hash", "text_length", "copies", F.inline("beside"))
             .select("text_hash", "text_length", "copies", "entity", F.explode("words").alias("word"))
             .where(F.col("word").rlike(r"\p{L}")).distinct())

    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    counts = docs.select(F.explode(F.array_distinct(F.split(text, NOT_A_WORD))).alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))
    entity = (texts.select("copies", F.explode(F.array_distinct("beside.entity")).alias("entity"))
              .groupBy("entity").agg(F.sum("copies").alias("n_entity")))
    pairs = (words.groupBy("entity", "word").agg(F.sum("copies").alias("n_both"), F.count("*").alias("texts"))
             .where(F.col("texts") >= min_texts))
    total = docs.agg(F.count("*").alias("n"))
    shared = F.log(F.col("n") * F.col("n_both") / (F.col("n_word") * F.col("n_entity")))
    known = F.log(F.col("n") / F.col("n_entity"))
    telling = (pairs.join(counts, "word").join(entity, "entity").crossJoin(F.broadcast(total))
               .select("entity", "word", F.when(known > 0, shared / known).otherwise(0.0).alias("disclosure"))
               .where(F.col("disclosure") >= generalise_at))
    return (words.join(telling, ["entity", "word"]).groupBy("text_hash", "text_length", "word")
            .agg((F.max("disclosure") >= remove_at).alias("removed")))


def term_places(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``terms`` by text: the span of every occurrence of its ``revealing_words``, with what to write instead as ``value``.

    Addresses are matched along with words, and so no word is found inside one."""
    pattern = f"{PATTERNS['email']}|[{IN_WORD}]++"
    texts = texts.join(words.select("text_hash", "text_length").distinct(), ["text_hash", "text_length"], "left_semi")
    texts = texts.select("text_hash", "text_length", F.inline(F.array(F.struct(
        F.regexp_extract_all("text_", F.lit(pattern), F.lit(0)).alias("found_"), F.split("text_", pattern, -1).alias("between_")))))
    places = texts.select("text_hash", "text_length", F.inline(_spans(F.col("between_"), F.col("found_"), F.lit("term")))).withColumn("word", F.lower("value"))
    value = F.when(F.col("removed"), "").otherwise("<term>").alias("value")
    return (places.join(words, ["text_hash", "text_length", "word"]).groupBy("text_hash", "text_length")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind", value))).alias("terms")))


def text_key(text: str) -> tuple[Column, Column]:
    return F.xxhash64(text).alias("text_hash"), F.length(text).alias("text_length")


def find_personal_data(docs: DataFrame, text_col: str = "text", **thresholds) -> DataFrame:
    """``row_``, ``text_``, one array of spans per kind in ``PATTERNS``, and ``terms``.

    ``terms`` are the spans of every occurrence of the text's ``revealing_words``, which takes
    ``thresholds``. Their ``kind`` is "term", and their ``value`` is what to write instead
    ("<term>" or nothing). One row per input row; repeated rows and repeated texts are all
    covered, and a null text is empty.
    """
    texts = texts_with_entities(docs, text_col)
    terms = term_places(texts, materialize(revealing_words(docs, texts, text_col=text_col, **thresholds)))
    rows = with_personal_data(docs, text_col).select("*", *text_key("text_")).join(terms, ["text_hash", "text_length"], "left")
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    return rows.select("row_", "text_", *PATTERNS, F.coalesce("terms", none).alias("terms"))


def sanitise(docs: DataFrame, text_col: str = "text", **thresholds) -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as "<email>", and telling words too.

    Only texts with a find change. Where finds overlap, the first names the kind. Columns, order of columns and rows stay as they are.
    """
    found = find_personal_data(docs, text_col, **thresholds)
    found = found.select("row_", "text_", F.inline(F.array(F.struct(F.array_sort(F.concat(*PATTERNS, "terms")).alias("spans_"), _parts(F.col("text_")).alias("parts_")))))
    spans = F.col("spans_")

    def piece(at, n):
        span = F.get(spans, n)
        mark = F.when(span["kind"] == "term", span["value"]).otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
        fresh = F.concat(_between(F.col("parts_"), at, span["start"]), mark)
        made = F.struct(F.when(span["start"] >= at, fresh).otherwise("").alias("text"), F.greatest(at, span["end"]).alias("end"))
        return F.struct(F.greatest(at, span["end"]).alias("at"), made.alias("made"))

    pieces = _gather(F.size(spans), piece, "struct<text:string,end:int>")
    clean = F.transform(F.array(pieces), lambda p: F.concat(
        F.array_join(F.transform(p, lambda x: x["text"]), ""), _between(F.col("parts_"), F.element_at(p, -1)["end"], F.length("text_"))))[0]
    text = F.when(F.size(spans) > 0, clean).otherwise(F.col("row_")[text_col])
    return found.select(*((text if c == text_col else F.col("row_")[c]).alias(c) for c in docs.columns))
