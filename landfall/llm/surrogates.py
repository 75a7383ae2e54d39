"""Replace personal data by keyed surrogates, with built-in Spark functions only.

Every mail address, phone number, account number, network address, secret and titled name becomes
another value of its kind and format.  The surrogate is a keyed hash of the normalised value, so one
value has one surrogate in all documents, however it is written.  Surrogates that two values would
share, or that are real values of the corpus, are drawn again.  From the second new draw on, each makes
surrogates longer by one character, so that even a kind with few possible values never runs out of them.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import quoted, stored

#: Titles that announce a name, by the gender they tell.
TITLES = {
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Signor", "Господин", "Κύριος"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Signora", "Госпожа", "Κυρία"),
}
#: One syllable for each hexadecimal digit, and the endings of given names by gender, in each script.
SYLLABLES = {
    "latin": "ba de fi go lu ma ne pi ro su ta ve wi zo ka le",
    "cyrillic": "ба де фи го лу ма не пи ро су та ве ви зо ка ле",
    "greek": "βα δε φι γο λυ μα νε πι ρο συ τα βε κι ζο κα λε",
}
ENDINGS = {"latin": {"m": "n", "f": "na"}, "cyrillic": {"m": "н", "f": "на"}, "greek": {"m": "ς", "f": "να"}}

_NAME = r"\p{Lu}[\p{L}'’-]+"
# Each pattern can start only where a word starts, so long unbroken strings are read once.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<!\w)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "account": r"(?<![\w])\d{4}(?:[ -]?\d{4}){2,3}[ -]?\d{0,7}(?![\w])|(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)",
    "national": r"(?<![\w+.,/-])0[1-9](?<gap>[ .-]?)\d{2}(?:\k<gap>\d{2}){3}(?!\w)"
                r"|(?<![\w+.,/-])\(?0[1-9]\d{1,4}\)?[ /-](?:\d{5,8}|\d{2,4}(?: \d{2,4}){1,3})(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]*\d)[A-Z0-9]{1,3})?)(?!\w)",
    "secret": r"(?<!\w)[0-9a-fA-F]{32,64}(?!\w)",
    "name": r"(?<!\w)(?:" + "|".join(t for g in TITLES.values() for t in g) + rf")\.? {_NAME}(?: {_NAME}){{0,2}}",
}
PATTERN = "|".join(PATTERNS.values())


def found_in(text: str) -> Column:
    """All values of a text that are replaced, in order."""
    return F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))


def kind_of(value: Column) -> Column:
    """Which kind of value a found string is."""
    national = value.rlike("^0[1-9]") & ~value.rlike(f"^(?:{PATTERNS['account']})$")
    return (F.when(value.contains("@"), "email").when(value.rlike(r"^[0-9a-fA-F]{32,}$"), "secret")
            .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip").when(value.rlike(r"^[A-Z]{2}\d{2}"), "iban").when(value.rlike(r"^\p{L}"), "name")
            .when(value.rlike(r"^[+(]|^\d{3}[ .-]\d{3}[ .-]\d{4}$") | national, "phone").otherwise("account"))


def normalised(value: Column) -> Column:
    """The form that all spellings of a value share."""
    kind = kind_of(value)
    return F.when(kind.isin("phone", "account"), F.regexp_replace(value, r"[^+\d]", "")).when(
        kind == "iban", F.replace(value, F.lit(" "), F.lit(""))).when(kind == "name", value).otherwise(F.lower(value))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once and its expression held once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digits(hashed: Column) -> Column:
    return F.translate(hashed, "abcdef", "123789")


def _longer(draw: int) -> int:
    """Characters by which a surrogate outgrows its value."""
    return max(draw - 1, 0)


def _name(value: Column, secret: str, draw: int) -> Column:
    """A name of the same gender and script; every part has its own surrogate, so a surname alone still matches."""
    parts = F.split(value, " ")
    female = F.regexp_replace(parts[0], r"\.", "").isin(*TITLES["f"])
    script = F.when(value.rlike(r" \p{IsCyrillic}"), "cyrillic").when(value.rlike(r" \p{IsGreek}"), "greek").otherwise("latin")

    def part(p: Column, i: Column) -> Column:
        code = F.split(F.substring(F.sha2(F.concat_ws("|", F.lit(secret), F.lit("name"), F.lower(p), F.lit(draw)), 256), 1, 5 + _longer(draw)), "")

        def spelled(name: str) -> Column:
            syllables = F.array(*[F.lit(s) for s in SYLLABLES[name].split()])
            word = F.array_join(F.transform(code, lambda c: F.element_at(syllables, F.conv(c, 16, 10).cast("int") + 1)), "")
            given = F.when(female, ENDINGS[name]["f"]).otherwise(ENDINGS[name]["m"])
            return F.initcap(F.concat(word, F.when(i < F.size(parts) - 1, given).otherwise("")))

        made = F.when(script == "cyrillic", spelled("cyrillic")).when(script == "greek", spelled("greek")).otherwise(spelled("latin"))
        return F.when(i == 0, p).otherwise(made)

    return F.array_join(F.transform(parts, part), " ")


def surrogate(value: Column, secret: str, draw: int) -> Column:
    """Surrogate of a normalised value of the kind given with it as a struct (kind, norm)."""
    h = F.sha2(F.concat_ws("|", F.lit(secret), value["kind"], value["norm"], F.lit(draw)), 256)
    parts = _once(h, lambda h: F.struct(value["kind"].alias("kind"), value["norm"].alias("norm"), h.alias("h"), F.sha2(h, 256).alias("more")))
    return _once(parts, lambda v: _drawn(v["kind"], v["norm"], v["h"], v["more"], secret, draw))


def _drawn(kind: Column, norm: Column, h: Column, h2: Column, secret: str, draw: int) -> Column:
    """Surrogate of a value, from its keyed hash and that hash's own hash."""
    octet = [F.conv(F.substring(h, 2 * i + 1, 2), 16, 10) for i in range(1, 4)]
    address = F.concat_ws(".", (F.conv(F.substring(h, 1, 1), 16, 10) + 240).cast("int").cast("string"), *octet)  # a range that nobody uses
    if _longer(draw) > 2:  # no address is left there: go on in the range for documents
        address = F.concat(F.lit("2001:db8::"), F.array_join(F.array(*[F.substring(h, i, 4) for i in (1, 5, 9, 13)]), ":"))
    local, host = F.substring_index(norm, "@", 1), F.substring_index(norm, "@", -1)

    def like(text: Column, code: Column) -> Column:
        """Letters for letters and digits for digits, all else kept."""
        chars = F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike(r"\d"), _digits(F.substring(code, i % 64 + 1, F.lit(1)))).when(
            c.rlike(r"\p{L}"), F.translate(F.substring(code, i % 64 + 1, F.lit(1)), "0123456789abcdef", "abdefghiklmnorst")).otherwise(c))
        return F.array_join(chars, "")

    more = F.substring(F.sha2(F.concat(h, F.lit("+")), 256), 1, _longer(draw))
    mail = F.concat(like(local, h), more, F.lit("@"), like(F.regexp_replace(host, r"\.[^.]*$", ""), h2), F.lit(".example"))
    digits = _digits(F.concat(h, h2))
    number = F.when(norm.startswith("+"), F.concat(F.substring(norm, 1, 2), F.substring(digits, F.lit(1), F.length(norm) - 2 + _longer(draw)))).otherwise(
        F.substring(digits, F.lit(1), F.length(norm) + _longer(draw)))  # a country code keeps its first digit
    iban = F.array_join(F.transform(F.split(norm, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, i + 1, F.lit(1))).otherwise(c)), "")
    iban = F.concat(iban, _digits(more))
    return (F.when(kind == "email", mail).when(kind == "iban", iban).when(kind == "ip", address).when(kind == "secret", F.substring(h, F.lit(1), F.length(norm)))
            .when(kind == "name", _name(norm, secret, draw)).otherwise(number))


def _laid_out(value: Column, made: Column) -> Column:
    """A number's digits in the places of the original's; what is longer than the original follows at the end."""
    digits = F.regexp_replace(made, r"\D", "")
    chars = F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(digits, F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c))
    rest = F.substring(digits, F.length(F.regexp_replace(value, r"\D", "")) + 1, F.length(digits))
    return F.when(kind_of(value).isin("phone", "account", "iban"), F.concat(F.array_join(chars, ""), rest)).otherwise(made)


def redrawn(values: DataFrame, secret: str) -> DataFrame:
    """Surrogates (value, made) of the distinct values whose first draw is taken.

    A surrogate is taken if it is itself a value of the corpus or belongs to another value.
    """
    real = stored(values.select("value").distinct())
    drawn = real.select("value", surrogate(F.col("value"), secret, 0).alias("made"))
    drawn = stored(drawn.withColumn("kind", F.col("value.kind")))
    names = real.select(F.col("value.kind").alias("kind"), F.col("value.norm").alias("made"))
    owner = drawn.join(names, ["kind", "made"], "left_anti").groupBy("kind", "made").agg(F.min("value").alias("value"))
    settled = stored(owner)
    open_ = stored(drawn.select("value").join(settled.select("value"), "value", "left_anti"))
    again, draw = None, 0
    while not open_.isEmpty():  # each draw settles nearly all that are left
        draw += 1
        more = open_.select(F.col("value.kind").alias("kind"), surrogate(F.col("value"), secret, draw).alias("made"), "value")
        more = more.join(names, ["kind", "made"], "left_anti").join(settled.select("kind", "made"), ["kind", "made"], "left_anti")
        more = stored(more.groupBy("kind", "made").agg(F.min("value").alias("value")))
        settled = settled.unionByName(more)
        again = more if again is None else again.unionByName(more)
        open_ = stored(open_.join(more.select("value"), "value", "left_anti"))
    return (again if again is not None else settled.limit(0)).select("value", "made")


def _value(found: Column) -> Column:
    return F.struct(kind_of(found).alias("kind"), normalised(found).alias("norm"))


def with_surrogates(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """The same rows and columns, with surrogates for the personal data in the text column.

    Null and empty texts stay as they are.  The same secret gives the same surrogates again.  The text column is
    found whatever its case, as Spark does; other columns may have any name.
    """
    columns = docs.columns
    docs = docs.select(F.struct("*").alias("row"), F.col(quoted(text)).alias("text"))
    key, text, named = F.xxhash64("text"), "text", text
    mentions = stored(docs.select(key.alias("_key"), found_in(text).alias("found")).where("size(found) > 0")
                      .select("_key", F.explode(F.array_distinct("found")).alias("found")).distinct())
    again = stored(redrawn(mentions.select(_value(F.col("found")).alias("value")), secret))
    special = stored(mentions.withColumn("value", _value(F.col("found"))).join(again, "value").groupBy("_key").agg(
        F.map_from_entries(F.collect_list(F.struct("found", "made"))).alias("_again")))
    rows = docs.withColumn("_key", key).join(special, "_key", "left")

    # One step after the other, so that no step's expression is repeated inside the next.
    values = F.transform(found_in(text), lambda found: F.struct(found.alias("found"), _value(found).alias("value")))
    made = F.transform(values, lambda v: F.struct(v["found"].alias("found"), F.coalesce(
        F.try_element_at("_again", v["found"]), surrogate(v["value"], secret, 0)).alias("made")))
    rows = rows.withColumn("_made", F.transform(made, lambda v: _laid_out(v["found"], v["made"])))
    between = F.transform(F.split(F.col(text), PATTERN, -1), lambda gap, i: F.when(i == 0, gap).otherwise(
        F.concat(F.element_at("_made", F.greatest(i, F.lit(1))), gap)))
    replaced = F.when(F.size("_made") > 0, F.array_join(between, "")).otherwise(F.col(text))
    return rows.select(*[replaced.alias(c) if c.lower() == named.lower() else F.col("row")[c].alias(c) for c in columns])


def documents_with_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with surrogates for personal data.

    The secret comes from the setting landfall.surrogates.secret; without it every run draws its own.
    """
    secret = spark.conf.get("landfall.surrogates.secret", None) or secrets.token_hex(32)
    return with_surrogates(spark.read.parquet(f"{tables}/documents.parquet"), secret)
