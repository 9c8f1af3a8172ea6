"""Surrogates for personal data: other values of the same kind and form.

Mentions are found by pattern. Mentions of one entity, say a phone number
written in two ways, share a canonical form, and each canonical form gets one
surrogate for the whole corpus, derived from a secret key. So texts still tell
who is who, but not who they are:

* given names become given names of the same script and gender;
* surnames keep their script, capitals, vowel pattern and gendered ending;
* numbers keep their punctuation and, while numbers of their length are free, their length;
  card numbers stay valid or invalid;
* mail addresses move to reserved example domains.

A name is found beside another name or a title. Where it stands alone elsewhere in the
same text, it gets the same surrogate; a word that is spelt like it does too.

Surrogates are checked against each other and against all real entities; those
that collide are drawn again until every entity has one of its own. Everything
runs in Spark's own expressions.

Defined results: a null text stays null; a text without personal data is
unchanged; repeated rows get the same text; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import as_rows
from quarry.session import work_dir

#: Given names by script and gender.
GIVEN_NAMES = {
    "latin female": ["Anna", "Carmen", "Charlotte", "Claire", "Elena", "Emily", "Emma", "Julia", "Laura", "Linda",
                     "Maria", "Marie", "Mary", "Patricia", "Sarah", "Sophie", "Susan", "Ursula"],
    "latin male": ["Andreas", "Antonio", "Carlos", "Daniel", "David", "Hans", "James", "John", "Jürgen", "Louis",
                   "Michael", "Pablo", "Paul", "Peter", "Pierre", "Robert", "Thomas", "William"],
    "cyrillic female": ["Анна", "Екатерина", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"],
    "cyrillic male": ["Александр", "Алексей", "Андрей", "Владимир", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей"],
}
_SMALL = ["aeiouy", "bcdfghjklmnpqrstvwxz", "äöüåæøœ", "áéíóúý", "àèêâîôûëïùò", "ñçšžčřłćńśźżđğşťďňţț", "ãõąęėįųūőűāēīěů",
          "аеиоуыэюяёіїє", "бвгдзклмнпрстжйфхцчшщъьґў", "αεηιουωάέήίόύώϊϋΐΰ", "βγδζθκλμνξπρσςτφχψ",
          "աեէըիոօ", "բգդզթժլխծկհձղճմյնշչպջռսվտրցւփքֆ"]
#: Letters that stand in for each other. Capitals stand in for capitals.
ALPHABETS = ["0123456789", *_SMALL, *["".join(dict.fromkeys(c.upper() for c in x if len(c.upper()) == 1)) for x in _SMALL]]
#: For letters of no alphabet above.
OTHER_SMALL, OTHER_CAPITALS = ALPHABETS[2], ALPHABETS[2].upper()
#: A surrogate that is taken gets a letter more after every so many attempts.
ATTEMPTS_A_LETTER = 2
#: A number gets a digit more after every so many, as its length is part of its form.
ATTEMPTS_A_DIGIT = 6
#: Endings of surnames that tell the gender.
GENDERED = r"(ова|ева|ина|ская|ов|ев|ин|ский)$"

_NAMES = "|".join(n for names in GIVEN_NAMES.values() for n in names)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Kind -> pattern, in order of precedence.
KINDS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<![\w+])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}(?!\d)",
    "number": r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?!\w)",
    "given": rf"(?<!\p{{L}})(?:{_NAMES})(?= \p{{Lu}}\p{{Ll}})",
    "surname": rf"(?<=(?<!\p{{L}})(?:{_NAMES}|Mr\.?|Mrs\.?|Ms\.?|Dr\.?|Herr|Frau) )\p{{Lu}}\p{{Ll}}+(?:-\p{{Lu}}\p{{Ll}}+)?",
}
#: One pattern for all. The look-aheads decide by the first characters which kinds to try.
PERSONAL = (f"{KINDS['mail']}|(?=[0-9+(])(?:{KINDS['address']}|{KINDS['phone']}|{KINDS['number']})"
            rf"|(?=\p{{Lu}}\p{{Ll}})(?:{KINDS['given']}|{KINDS['surname']})")


#: A word that may be a name standing alone.
LONE = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?(?![\p{L}\p{N}])"


def _kind(mention: Column) -> Column:
    return (F.when(mention.contains("@"), "mail")
            .when(mention.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "address")
            .when(mention.rlike(r"^[+(]|^\d{3}[ .-]\d{3}[.-]\d{4}$"), "phone")
            .when(mention.rlike(r"^\d"), "number")
            .when(mention.isin(*[n for names in GIVEN_NAMES.values() for n in names]), "given")
            .otherwise("surname"))


def _canonical(kind: Column, mention: Column) -> Column:
    return (F.when(kind.isin("phone", "number"), F.regexp_replace(mention, r"\D", ""))
            .when(kind == "mail", F.lower(mention)).otherwise(mention))


def _drawn(at: Column | int) -> Column:
    """A number under 65,536 from four hexadecimal digits of the column ``digest``."""
    start = (F.lit(at) if isinstance(at, int) else at) * 4 % 125 + 1
    return F.conv(F.substring(F.col("digest"), start, F.lit(4)), 16, 10).cast("int")


def _swapped(text: Column) -> Column:
    """Each letter and digit replaced by one of its alphabet; other characters stay."""
    def one(char: Column, at: Column) -> Column:
        fitting = F.filter(F.array(*[F.lit(x) for x in ALPHABETS]), lambda letters: F.contains(letters, char))
        letters = F.coalesce(F.get(fitting, F.lit(0)), F.when(char.rlike(r"^\p{Lu}"), OTHER_CAPITALS)
                             .when(char.rlike(r"^\p{L}"), OTHER_SMALL).otherwise(char))
        return F.substring(letters, _drawn(at) % F.greatest(F.length(letters), F.lit(1)) + 1, F.lit(1))
    return F.array_join(F.transform(F.split(text, ""), one), "")


def _surrogate() -> Column:
    """From the columns kind, canon, attempt and digest."""
    canon = F.col("canon")
    more = F.floor(F.col("attempt") / ATTEMPTS_A_LETTER).cast("int")
    longer = lambda text, letters: F.concat(text, F.left(F.repeat(letters, more), more))
    host, last = F.split_part(canon, F.lit("@"), F.lit(2)), F.regexp_extract(canon, r"\.(com|net|org)$", 1)
    mail = F.concat(_swapped(F.concat(longer(F.split_part(canon, F.lit("@"), F.lit(1)), F.lit("na")), F.lit("@"),
                                      F.split_part(host, F.lit("."), F.lit(1)))),
                    F.lit(".example."), F.when(last == "", "com").otherwise(last))
    address = F.concat_ws(".", _drawn(0) % 223 + 1, _drawn(1) % 256, _drawn(2) % 256, _drawn(3) % 254 + 1)
    zeros = F.repeat(F.lit("0"), F.floor(F.col("attempt") / ATTEMPTS_A_DIGIT).cast("int"))
    phone = F.concat(F.left(canon, F.lit(1)), _swapped(F.concat(F.substring(canon, F.lit(2), F.length(canon)), zeros)))
    # The last digit decides whether a card number is valid.
    stem = _swapped(F.concat(F.left(canon, F.length(canon) - 1), zeros))
    valid = lambda digits: F.call_function("luhn_check", digits)
    digits = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")),
                      lambda d: valid(F.concat(stem, d)) == valid(canon))
    number = F.concat(stem, F.get(digits, _drawn(30) % F.size(digits)))
    ending = F.regexp_extract(canon, GENDERED, 1)
    stem = F.left(canon, F.length(canon) - F.length(ending))
    surname = F.concat(_swapped(longer(stem, F.lower(F.regexp_replace(stem, r"\P{L}", "")))), ending)
    return (F.when(F.col("kind") == "mail", mail).when(F.col("kind") == "address", address)
            .when(F.col("kind") == "phone", phone).when(F.col("kind") == "number", number).otherwise(surname))


def _given_name(key: str, name: Column) -> Column:
    """A shift within the name's own list: distinct names stay distinct, none stays the same."""
    out = F.lit(None).cast("string")
    for group, names in GIVEN_NAMES.items():
        listed = F.array(*[F.lit(n) for n in names])
        shift = F.pmod(F.xxhash64(F.lit(key), F.lit(group)), F.lit(len(names) - 1)) + 1
        place = F.array_position(listed, name)
        out = F.when(place > 0, F.get(listed, ((place - 1 + shift) % len(names)).cast("int"))).otherwise(out)
    return out


def assign_surrogates(entities: DataFrame, key: str, max_rounds: int = 50) -> DataFrame:
    """(kind, canon, surrogate): one surrogate per distinct entity, none shared, none real."""
    def draw(df: DataFrame) -> DataFrame:
        digest = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "canon", F.col("attempt").cast("string")), 512)
        return (df.withColumn("digest", digest).withColumn("surrogate", _surrogate())
                .select("kind", "canon", "attempt", "surrogate").checkpoint())

    current = draw(entities.select("kind", "canon").distinct().withColumn("attempt", F.lit(0)))
    for _ in range(max_rounds):
        claims = current.select("kind", F.col("surrogate").alias("text"), F.struct("attempt", "canon").alias("by"))
        real = current.select("kind", F.col("canon").alias("text"), F.lit(None).cast(claims.schema["by"].dataType).alias("by"))
        clashes = (claims.unionByName(real).groupBy("kind", "text")
                   .agg(F.min("by").alias("first"), F.count("by").alias("claims"), F.count(F.lit(1)).alias("n"))
                   .where("claims > 0 AND n > 1")
                   .select(F.col("kind").alias("_kind"), F.col("text").alias("_text"),
                           F.when(F.col("n") == F.col("claims"), F.col("first.canon")).alias("_first")).checkpoint())
        if clashes.isEmpty():
            return current.drop("attempt")
        # Of equal claims the oldest stays, unless the text is a real entity.
        loses = F.col("_text").isNotNull() & ~F.col("canon").eqNullSafe(F.col("_first"))
        current = draw(current.join(clashes, (F.col("kind") == F.col("_kind")) & (F.col("surrogate") == F.col("_text")), "left")
                       .withColumn("attempt", F.col("attempt") + loses.cast("int")))
    raise RuntimeError("surrogates still collide; some kind has more entities than its form allows")


def _poured(mention: Column, digits: Column) -> Column:
    """``digits`` in the punctuation of ``mention``; those beyond its length follow at the end."""
    def one(char: Column, at: Column) -> Column:
        place = F.length(F.regexp_replace(F.left(mention, at + 1), r"\D", ""))
        return F.when(char.rlike(r"\d"), F.substring(digits, place, F.lit(1))).otherwise(char)
    rest = F.substring(digits, F.length(F.regexp_replace(mention, r"\D", "")) + 1, F.length(digits))
    return F.concat(F.array_join(F.transform(F.split(mention, ""), one), ""), rest)


def _lone_names(part: Column) -> Column:
    """Struct of ``part`` with the names of the map ``new`` replaced, and how many there were."""
    def replaced(words: Column) -> Column:
        text = F.array_join(F.transform(F.split(part, LONE, -1), lambda between, i: F.concat(
            between, F.coalesce(F.col("new")[F.get(words, i)], F.get(words, i), F.lit("")))), "")
        return F.struct(text.alias("text"), F.size(F.filter(words, lambda w: F.col("new")[w].isNotNull())).alias("n"))
    # An array of one, so that the words are looked for once and not for each of them.
    return F.get(F.transform(F.array(F.regexp_extract_all(part, F.lit(LONE), F.lit(0))), replaced), F.lit(0))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in its text, plus ``n_replaced`` (replacing such a column).

    ``key`` must stay secret: whoever has it can test guesses. The same key gives the same
    surrogates for the same corpus.
    """
    work_dir(docs.sparkSession)
    found = F.regexp_extract_all(text_col, F.lit(PERSONAL), F.lit(0))
    has = F.coalesce(F.col(text_col).rlike(PERSONAL), F.lit(False))
    marked = as_rows(docs.where(has), text_key=F.sha2(F.col(text_col), 256), text=F.col(text_col), old=found)
    mentions = (marked.select("text_key", F.explode(F.array_distinct("old")).alias("mention")).distinct()
                .withColumn("kind", _kind(F.col("mention")))
                .withColumn("canon", _canonical(F.col("kind"), F.col("mention"))).checkpoint())
    drawn = assign_surrogates(mentions.where("kind != 'given'"), key)
    mention = F.col("mention")
    replaced = (F.when(F.col("kind") == "given", _given_name(key, mention))
                .when(F.col("kind").isin("phone", "number"), _poured(mention, F.col("surrogate")))
                .otherwise(F.col("surrogate")))
    by_text = (mentions.join(drawn, ["kind", "canon"], "left")
               .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct(mention, replaced))).alias("new")))
    parts = F.transform(F.split("text", PERSONAL, -1), _lone_names)
    text = F.array_join(F.transform("parts", lambda part, i: F.concat(
        part["text"], F.coalesce(F.col("new")[F.get("old", i)], F.lit("")))), "")
    count = F.size("old") + F.aggregate("parts", F.lit(0), lambda n, part: n + part["n"])
    others = [f"row.`{c}`" for c in docs.columns if c not in (text_col, "n_replaced")]
    changed = (marked.join(by_text, "text_key").withColumn("parts", parts)
               .select(*others, text.alias(text_col), count.alias("n_replaced")))
    same = as_rows(docs.where(~has)).select(*others, f"row.`{text_col}`", F.lit(0).alias("n_replaced"))
    return same.unionByName(changed)
