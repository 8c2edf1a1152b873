"""Replacement of personal data by keyed surrogates, in DataFrame operations only.

E-mail addresses, telephone numbers, IP addresses, card numbers and names are replaced
by made-up values of the same type, length, script, case and (for names) gender.  A name
is found after a form of address, and then wherever it is mentioned again in the same text.  One value gets the same surrogate wherever it occurs,
and no two values share one: surrogates that collide with each other or with a real
value are drawn again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.session import new_output_dir

_EDGE, _END = r"(?<![\p{L}\p{N}.])", r"(?![\p{L}\p{N}])"
#: Marks a name that is mentioned again; no character of any text.
_MARK = "\ufffe"
#: Forms of address and the gender they tell.
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"]
OTHER_TITLES = ["Dr", "Prof"]


def _titles(titles: list[str]) -> str:
    """Any of the forms of address, also in capitals, and several of them in a row."""
    return "(?:" + "|".join(titles + [t.upper() for t in titles]) + ")"


_TITLE = _titles(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
#: Small words before a surname, and a name's word with inner capitals, apostrophes, hyphens and initials before it.
_SMALL = r"(?:v[oa]n|de|del|della|di|da|dos|ten|ter)\x20(?:(?:de[rnm]|la|las|los)\x20)?"
#: Repetitions are possessive: Java's expressions would need a stack as deep as a long name otherwise.
_WORD = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]++(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+"
_NAME = rf"{_MARK}?(?:{_SMALL})?(?:\p{{Lu}}\.\x20?)*+{_MARK}?{_WORD}"
_MENTION = rf"(?<![\p{{L}}\p{{N}}'’-])(?:{_SMALL})?{_WORD}"
#: Numbers without a country code: a trunk zero, an area code in brackets, or groups of 3, 3 and 4 digits.
#: Dates, serial numbers of journals, IP addresses, card numbers and parts of longer numbers are none.
_NATIONAL = (r"(?<!\d[.,/-])(?!\d\d[\x20./-]?\d\d[\x20./-]?(?:19|20)\d\d(?!\d)|\d{4}-\d{4}(?![\x20-]?\d)"
             r"|\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)|\d{4}(?:[\x20-]\d{4}){3}(?!\d)|(?<=\d\x20)\d{3}(?:\x20\d{3})+(?!\d))"
             r"(?:00?[1-9](?:[\x20./-]?\d){6,12}|(?:1[\x20.-]?)?\(\d{2,5}\)[\x20-]?\d(?:[\x20./-]?\d){5,8}"
             r"|(?:1[\x20.-])?\d{3}[\x20.-]\d{3}[\x20.-]\d{4})(?![.,/-]\d)")
#: Names after a form of address.
_TITLED_NAME = (rf"(?=[\p{{Lu}}{_MARK}]|{_SMALL}[\p{{Lu}}{_MARK}])(?<=(?<![\p{{L}}\p{{N}}]){_TITLE}\.?\x20)"
                rf"(?!{_TITLE}(?!\p{{L}})){_NAME}(?:\x20(?!{_TITLE}(?!\p{{L}})){_NAME})*+")
#: Kinds in the order in which they are told apart.  A domain has at most 127 parts.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){0,125}\.\p{L}{2,}",
    "phone": _EDGE + r"(?:(?:\+\d{1,3}[\x20.-]?)(?:\(\d{1,4}\)|\d{1,4})(?:[\x20.-]?\d{2,5}){1,4}|(?=[\d(])" + _NATIONAL + ")" + _END,
    "ip": _EDGE + r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)" + r"(?![\p{L}\p{N}]|\.\d)",
    "card": _EDGE + r"(?:\d{13,19}|\d{4}(?:[\x20-]\d{4}){3})" + _END,
    "name": rf"(?:{_TITLED_NAME}|{_MARK}(?:{_SMALL})?{_WORD}(?:\x20{_MARK}(?:{_SMALL})?{_WORD})*+)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: A form of address before a name; the first letter is tested first, as most places fail there.
TITLED = rf"(?=[MHFSГDP]){_TITLE}\.?\x20(?:{_SMALL})?\p{{Lu}}"
#: The spaces between the parts of a name; initials stay with the word before, small words with the one after.
BETWEEN = r"(?<!(?<!\p{L})(?:v[oa]n|de|del|della|di|da|dos|ten|ter|de[rnm]|la|las|los))\x20(?!\p{Lu}\.)"
#: First names and the endings of surnames from which surrogate names are made, by gender and script.
NAMES = {
    ("m", "latin"): ["Adrian", "Bruno", "Conrad", "Damian", "Edgar", "Felix", "Gregor", "Hugo", "Ivo", "Julian",
                     "Kilian", "Leon", "Magnus", "Nestor", "Oscar", "Pascal"],
    ("f", "latin"): ["Alma", "Bianca", "Clara", "Dora", "Elena", "Flora", "Greta", "Helena", "Irma", "Julia",
                     "Klara", "Lena", "Marta", "Nora", "Olga", "Paula"],
    ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл"],
    ("f", "cyrillic"): ["Анна", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Ирина", "Ксения"],
}
#: Two-letter parts of made-up surnames.
LATIN_PARTS = "badefigokulameniporasetivowazelu"
CYRILLIC_PARTS = "бадефигокуламенипорасетиводазелу"
#: Letters that replace each other within a script, so that accents and alphabets stay.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "àâäáãåæçèéêëìíîïñòóôõöøùúûüýÿœß",
             "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω", "άέήίόύώ"]


def _kind(value: Column) -> Column:
    kind = F.lit("name")
    for name in ("card", "ip", "phone", "email"):
        kind = F.when(value.rlike("^(?:" + PATTERNS[name] + ")$"), F.lit(name)).otherwise(kind)
    return kind


def _digest(secret: str, kind: Column, value: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("\0", F.lit(secret), kind, value, attempt.cast("string"), F.lit(secret)), 512)


def _draw(digest: Column, place: Column | int, n: Column | int) -> Column:
    """A number below ``n`` from the digest's bytes, another one for each place."""
    mixed = F.xxhash64(digest, F.lit(place) if isinstance(place, int) else place)
    return F.pmod(mixed, F.lit(n) if isinstance(n, int) else n).cast("int")


def _letters_replaced(value: Column, digest: Column, keep: str = "") -> Column:
    """Each letter and digit moved to another place of its alphabet; the rest stays."""
    def moved(char: Column, place: Column) -> Column:
        out = char
        for alphabet in ALPHABETS:
            at = F.instr(F.lit(alphabet), char)
            new = F.substring(F.lit(alphabet), F.pmod(at - 1 + _draw(digest, place, len(alphabet)), F.lit(len(alphabet))) + 1, 1)
            out = F.when(at > 0, new).otherwise(out)
        return F.when(char.isin(*keep), char).otherwise(out) if keep else out

    return F.array_join(F.transform(F.split(value, ""), moved), "")


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit is the one that its others call for (Luhn's rule)."""
    body = F.substring(number, F.lit(1), F.length(number) - 1)
    digits = F.split(F.reverse(F.regexp_replace(body, "[^0-9]", "")), "")

    def weighed(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(place % 2 == 1, digit.cast("int")).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    total = F.aggregate(F.transform(digits, weighed), F.lit(0), lambda a, b: a + b)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _made_up(parts: Column, digest: Column, place: Column | int, n: Column) -> Column:
    """A capitalised word of ``n`` two-letter parts, another one for each place."""
    return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), n), lambda k: F.substring(
        parts, 2 * _draw(digest, k + 100 * place, 16) + 1, 2)), ""))


def _first_name(gender: Column, cyrillic: Column, parts: Column, digest: Column, attempt: Column) -> Column:
    """A listed name of the gender and script, or where that is taken a made-up one with a usual ending."""
    listed = F.lit(" ".join(NAMES["m", "latin"]))
    for (sex, alphabet), names in NAMES.items():
        listed = F.when((gender == sex) & (cyrillic == (alphabet == "cyrillic")), F.lit(" ".join(names))).otherwise(listed)
    ending = F.when(gender == "f", F.when(cyrillic, "на").otherwise("na")).otherwise(F.when(cyrillic, "н").otherwise("n"))
    return F.when(attempt == 0, F.element_at(F.split(listed, " "), _draw(digest, 1, F.size(F.split(listed, " "))) + 1)) \
        .otherwise(F.concat(_made_up(parts, digest, 1, attempt + 2), ending))


def _surrogate(kind: Column, value: Column, gender: Column, digest: Column, parts: Column, attempt: Column) -> Column:
    """A made-up value of the same kind.  Values are in lower case but for names.

    Where several attempts found no free value of the same length, longer ones are drawn.
    """
    cyrillic = parts == CYRILLIC_PARTS
    surname = F.array_join(F.transform(F.split(value, "-"), lambda _, k: _made_up(parts, digest, k, attempt + 5)), "-")
    more = F.when(attempt > 3, _draw(digest, 98, 10 ** 9).cast("string")).otherwise("")
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: (_draw(digest, k, 254) + 1).cast("string")), ".")
    country = F.when(kind == "phone", F.regexp_extract(value, r"^\+\d{1,3}(?=[\x20.(-])|^\+\d|^\(?00?[1-9]", 0)).otherwise("")
    number = F.concat(country, _letters_replaced(F.substring(value, F.length(country) + 1, F.length(value)), digest), more)
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    email = F.concat(_letters_replaced(local, digest), F.lit("@mail"), _draw(digest, 99, 1000), more,
                     F.lit(".example."), F.substring_index(domain, ".", -1))
    return F.when(kind == "email", email).when(kind == "card", _with_check_digit(number)).when(kind == "phone", number).when(kind == "ip", octets) \
        .when(kind == "first name", _first_name(gender, cyrillic, parts, digest, attempt)).otherwise(surname)


def _parts(entity: Column) -> Column:
    """What gets a surrogate of its own: each part of a name, so that all stay the same apart; else the value."""
    def part(kind: Column | str, value: Column, gender: Column, opens: bool) -> Column:
        capitals = (F.length(value) > 2) & (value == F.upper(value))
        lowered = F.lower(F.regexp_replace(value, r"(?<=\p{L}{2})\x20\p{Lu}\..*", ""))
        return F.struct(F.lit(kind).alias("kind") if isinstance(kind, str) else kind.alias("kind"), lowered.alias("value"),
                        gender.alias("gender"), F.lit(opens).alias("opens"), capitals.alias("capitals"))

    value, none = entity["value"], F.lit("")
    words = F.split(value, BETWEEN)
    surnames = F.transform(F.slice(words, 2, F.size(words)), lambda w: part("surname", w, none, False))
    return F.when(entity["kind"] != "name", F.array(part(entity["kind"], value, none, True))) \
        .when(entity["is_first"], F.array(part("first name", value, entity["gender"], True))) \
        .when(F.size(words) > 1, F.concat(F.array(part("first name", words[0], entity["gender"], True)), surnames)) \
        .otherwise(F.array(part("surname", value, none, True)))


def distinct_surrogates(values: DataFrame, secret: str) -> DataFrame:
    """(kind, value, gender, surrogate) for distinct (kind, value, gender) rows in lower case.

    No surrogate occurs twice or is a value, whatever its case.
    """
    spark, folder = values.sparkSession, new_output_dir(values.sparkSession, "surrogates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    drawn = stored(values.withColumn("attempt", F.lit(0)), "values")
    step = 0
    while True:
        # Stored on their own first, so that the long expression below reads columns.
        drawn = stored(drawn.withColumns({
            "digest": _digest(secret, F.col("kind"), F.col("value"), F.col("attempt")),
            "parts": F.when(F.col("value").rlike(r"\p{IsCyrillic}"), CYRILLIC_PARTS).otherwise(LATIN_PARTS)}), f"digests{step}")
        surrogate = _surrogate(*[F.col(c) for c in ("kind", "value", "gender", "digest", "parts", "attempt")])
        drawn = stored(drawn.withColumn("surrogate", surrogate).drop("digest", "parts"), f"drawn{step}")
        # The value that has kept its surrogate longest, then the least one, keeps it.
        drawn = drawn.withColumn("lowered", F.lower("surrogate"))
        holder = drawn.groupBy("kind", "lowered").agg(
            F.max(F.struct("attempt", "value", "gender")).alias("holder"), F.count(F.lit(1)).alias("n"))
        taken = drawn.select("kind", F.col("value").alias("lowered")).distinct().withColumn("real", F.lit(True))
        clash = holder.join(taken, ["kind", "lowered"], "left").where("n > 1 or real")
        if clash.isEmpty():
            return drawn.drop("attempt", "lowered")
        again = drawn.join(clash, ["kind", "lowered"], "left")
        loses = F.coalesce(F.col("real"), F.lit(False)) | (F.col("holder.value") != F.col("value")) \
            | (F.col("holder.gender") != F.col("gender"))
        drawn = again.withColumn("attempt", F.col("attempt") + F.coalesce(loses, F.lit(False)).cast("int")) \
            .select("kind", "value", "gender", "attempt")
        step += 1


def _with_mentions(rows: DataFrame) -> DataFrame:
    """Texts with a mark before each further mention of a name, and the first names found in them."""
    titled = F.when(F.col("text").rlike(TITLED), F.col("text")).otherwise("")
    names = F.regexp_extract_all(titled, F.lit(_TITLED_NAME), F.lit(0))
    women = F.regexp_extract_all(titled, F.lit(_titles(FEMALE_TITLES) + rf"\.?\x20(?:{_titles(OTHER_TITLES)}\.?\x20)*+({_TITLED_NAME})"), F.lit(1))
    found = F.regexp_extract_all(F.array_join(names, " | "), F.lit(_MENTION), F.lit(0))
    # A name written in capitals may be mentioned in small letters.
    spelled = F.concat(found, F.transform(found, lambda w: F.initcap(F.lower(w))))
    rest = F.regexp_extract_all(F.regexp_replace(titled, _TITLED_NAME, "|"), F.lit(_MENTION), F.lit(0))
    again = F.array_intersect(rest, spelled)
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}'’-])(?:\Q"), F.array_join(again, r"\E|\Q"), F.lit(r"\E)(?![\p{L}\p{N}]|['’-]\p{Lu})"))
    first = lambda names: F.transform(F.filter(names, lambda n: F.size(F.split(n, BETWEEN)) > 1),
                                      lambda n: F.lower(F.regexp_extract(n, r"^\S+", 0)))
    return rows.select("*", F.when(F.size(again) > 0, F.regexp_replace("text", pattern, F.lit(_MARK + "$0"))).otherwise(F.col("text")).alias("marked"),
                       first(names).alias("first_names"), first(women).alias("women"))


def replace_personal_data(docs: DataFrame, secret: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, n_entities, n_<kind>...) for each row, with personal data replaced.

    Values that differ only in case are one, and each part of a name keeps its surrogate
    wherever it is mentioned.  Where no form of address tells a gender, first names are
    taken for men's.  A null text stays null and an empty one empty; repeated rows each get
    the same result.  The same secret and rows give the same surrogates.  Only texts with
    personal data are shuffled.
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "private")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # Quick tests first: each kind of personal data needs a digit, an @ or a form of address.
    has = F.coalesce((F.contains("text", F.lit("@")) | F.col("text").rlike("[0-9]") | F.col("text").rlike(TITLED))
                     & F.col("text").rlike(ANY), F.lit(False))
    # Written before they are searched again, so that no expression below repeats another for each name.
    _with_mentions(rows.where(has)).drop("text").write.parquet(f"{folder}/marked")
    marked = spark.read.parquet(f"{folder}/marked")

    def entity(match: Column) -> Column:
        value = F.translate(match, _MARK, "")
        kind, first = _kind(match), F.lower(F.regexp_extract(value, r"^\S+", 0))
        is_first = match.startswith(_MARK) & ~F.contains(value, F.lit(" ")) & F.array_contains("first_names", first)
        return F.struct(kind.alias("kind"), F.when(kind == "name", value).otherwise(F.lower(value)).alias("value"),
                        F.when((kind == "name") & F.array_contains("women", first), "f").otherwise("m").alias("gender"),
                        F.coalesce(is_first, F.lit(False)).alias("is_first"))

    listed = F.transform(F.regexp_extract_all("marked", F.lit(ANY), F.lit(0)), entity)
    counts = [F.size(F.filter("listed", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    marked.select("doc_id", "marked", listed.alias("listed")).withColumn("entities", F.sha2(F.to_json("listed"), 256)) \
        .write.parquet(f"{folder}/listed")
    private = spark.read.parquet(f"{folder}/listed")

    # Texts with the same list of values share one row from here on, so copies cost nothing.
    lists = private.select("entities", "listed").dropDuplicates(["entities"])
    placed = lists.select("entities", F.posexplode(F.flatten(F.transform("listed", _parts))).alias("place", "e")) \
        .select("entities", "place", "e.*")
    known = distinct_surrogates(placed.select("kind", "value", "gender").distinct(), secret)
    # \1 stands before each value; a surname follows its first name after a space.
    is_name = F.col("kind").isin("first name", "surname")
    led = F.concat(F.when(F.col("opens"), "\1").otherwise(" "),
                   F.when(is_name & F.col("capitals"), F.upper("surrogate")).otherwise(F.col("surrogate"))).alias("led")
    replaced = placed.join(known, ["kind", "value", "gender"]).groupBy("entities").agg(
        F.sort_array(F.collect_list(F.struct("place", led))).alias("parts")) \
        .select("entities", F.split(F.substring(F.array_join("parts.led", ""), 2, 2 ** 31 - 1), "\1", -1).alias("surrogates"))
    pieces = F.split("marked", ANY, -1)
    woven = F.array_join(F.flatten(F.zip_with(pieces, "surrogates", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    done = private.join(replaced, "entities").select("doc_id", woven.alias("text"), F.size("listed").cast("long").alias("n_entities"), *counts)
    clean = rows.where(~has).select("doc_id", "text", *[F.lit(0).cast("long").alias(n) for n in ["n_entities", *[f"n_{k}" for k in PATTERNS]]])
    return clean.unionByName(done)
