"""Replace personal data in texts by made-up values of the same kind and look."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetflow.llm.shared_folder import cut_lineage

# Each pattern says where it may begin, so that no text is read again from every letter of a long word.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "person": r"\b(?:Mrs?|Ms|Miss|Herr|Frau|Monsieur|Madame|Señora?|Господин|Госпожа)\b\.? \p{Lu}\p{L}++(?: \p{Lu}\p{L}++)?",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "secret": r"(?<![\p{L}\p{N}])(?=[a-f]*+\d)(?=\d*+[a-f])[0-9a-f]{32,128}(?![\p{L}\p{N}])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "card": r"(?<![\d+])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![\p{L}\p{N}])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    "number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
# A look at the first character spares most places in a text the longer patterns.
FIRST = {"person": r"[MHFSГ]", "account": r"[A-Z]", "secret": r"[0-9a-f]", "address": r"\d", "card": r"\d", "phone": r"[+(\d]", "number": r"\d"}
ANY = "|".join(f"(?={FIRST[kind]}){of}" if kind in FIRST and "|(?<!" not in of else f"(?:{of})" for kind, of in PATTERNS.items())
# Texts without any of these hold nothing to replace.
SIGNS = r"[@\d]|M(?:rs?|s|iss|onsieur|adame)\b|Herr|Frau|Señor|Госп"
WOMEN = r"^(?:Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа)\b"
TITLE = r"^\p{L}+\.? "
# Letters a surrogate is spelled with, by script: vowels, then the others.
LETTERS = {
    r"\p{IsCyrillic}": ("аеиоуя", "бвгдзклмнпрст"),
    r"\p{IsGreek}": ("αεηιου", "βγδκλμνπρστ"),
    r"\p{IsHebrew}": ("אהוי", "בגדזחטכלמנסעפצקרשת"),
    r"\p{IsArabic}": ("اوي", "بتجدرسشعفقكلمن"),
    r"\p{IsHan}": ("安文明华", "林王李张陈杨周吴"),
    r"\p{L}": ("aeiou", "bcdfghklmnprstvz"),
}


def _kind(value: Column) -> Column:
    kind = F.lit("number")
    for name in reversed(PATTERNS):
        kind = F.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _identity(kind: Column, value: Column) -> Column:
    """What two spellings of one entity share: ten last digits of a phone number, digits of a card, small letters of an address."""
    digits = F.regexp_replace(value, r"\D", "")
    return (
        F.when(kind == "phone", F.right(digits, F.lit(10)))
        .when(kind.isin("card", "number"), digits)
        .when(kind == "email", F.lower(value))
        .when(kind == "account", F.replace(value, F.lit(" "), F.lit("")))
        .otherwise(value)
    )


def _pick(choices: str, number: Column) -> Column:
    return F.substring(F.lit(choices), number % len(choices) + 1, F.lit(1))


def _respell(character: Column, number: Column) -> Column:
    """Another character of the same class: digit, or letter of the same script and case."""
    small = F.lower(character)
    letter = F.lit(None).cast("string")
    for script, (vowels, others) in reversed(LETTERS.items()):
        vowel = small.rlike(f"[{vowels}àâäéèêëíîïóôöúûü]")
        letter = F.when(small.rlike(script), F.when(vowel, _pick(vowels, number)).otherwise(_pick(others, number))).otherwise(letter)
    letter = F.when(small != character, F.upper(letter)).otherwise(letter)
    return F.when(character.rlike(r"\d"), _pick("0123456789", number)).otherwise(F.coalesce(letter, character))


def _bytes_of(*parts: Column) -> Column:
    digest = F.sha2(F.concat_ws("\x1f", *parts), 512)
    return F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.conv(F.substring(digest, 2 * i + 1, F.lit(2)), 16, 10).cast("int"))


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def _surrogate(kind: Column, identity: Column, attempt: Column, secret_key: str) -> Column:
    """A keyed replacement of an identity; another attempt gives another one."""
    numbers = _bytes_of(F.lit(secret_key), kind, attempt.cast("string"), identity)
    at = lambda i: F.get(numbers, i % 64)
    plain = lambda value, until: F.array_join(F.transform(
        _characters(value), lambda c, i: F.when(i >= until, c).otherwise(_respell(c, at(i)))), "")
    # Short values of a kind soon run out, so later attempts are longer, without end.
    longer = F.slice(F.concat(numbers, numbers), 40, F.floor(attempt / 4).cast("int"))
    vowels, digits = (F.array_join(F.transform(longer, lambda n: _pick(of, n)), "") for of in ("aeiou", "123456789"))

    last = F.char_length(identity) - 1
    given = F.array_join(F.transform(_characters(identity), lambda c, i: F.when(
        i == last, _given_ending(c, kind == "woman")).otherwise(_respell(c, at(i)))), "")
    address = F.array_join(F.transform(F.slice(numbers, 1, 4), lambda n: (n % 254 + 1).cast("string")), ".")
    secret = F.substring(F.concat(*[F.sha2(F.concat_ws("\x1f", F.lit(secret_key), F.lit(str(i)), attempt.cast("string"), identity), 256) for i in range(2)]), F.lit(1), F.char_length(identity))
    ending = F.char_length(F.substring_index(identity, ".", -1))
    return (
        F.when(kind.isin("woman", "man"), F.concat(F.left(given, last), vowels, F.right(given, F.lit(1))))
        .when(kind == "surname", F.concat(plain(identity, F.lit(1 << 20)), vowels))
        .when(kind == "address", address).when(kind == "secret", secret)
        .when(kind == "email", F.concat(vowels, plain(identity, F.char_length(identity) - ending)))
        .otherwise(F.concat(digits, plain(identity, F.lit(1 << 20))))
    )


def _given_ending(character: Column, woman: Column) -> Column:
    """Last letter of a given name: -a for women, a consonant for men, in the name's script."""
    ending = F.when(woman, "a").otherwise("n")
    for script, woman_ends, man_ends in ((r"\p{IsCyrillic}", "а", "н"), (r"\p{IsGreek}", "α", "ς"), (r"\p{IsHan}", "芳", "强")):
        ending = F.when(character.rlike(script), F.when(woman, woman_ends).otherwise(man_ends)).otherwise(ending)
    return ending


def _in_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Put the surrogate's characters where the value has its own; separators, prefixes and capitals stay."""
    characters = _characters(value)
    after = lambda i: F.char_length(F.regexp_replace(F.substring(value, i + 2, F.char_length(value)), r"[^\p{L}\p{N}]", ""))
    own = lambda i: F.substring(surrogate, F.char_length(surrogate) - after(i), F.lit(1))
    slots = F.char_length(F.regexp_replace(value, r"[^\p{L}\p{N}]", ""))
    surplus = F.left(surrogate, F.greatest(F.char_length(surrogate) - slots, F.lit(0)))
    spread = F.array_join(F.transform(characters, lambda c, i: F.when(
        ~c.rlike(r"[\p{L}\p{N}]") | (after(i) >= F.char_length(surrogate)), c).otherwise(own(i))), "")
    cased = F.array_join(F.transform(characters, lambda c, i: F.when(
        c != F.lower(c), F.upper(F.substring(surrogate, i + 1, F.lit(1)))).otherwise(F.substring(surrogate, i + 1, F.lit(1)))), "")
    rest = F.substring(surrogate, F.size(characters) + 1, F.char_length(surrogate))
    return (
        F.when(kind.isin("phone", "card", "number", "account"), F.concat(surplus, spread))
        .when(kind == "email", F.concat(cased, rest)).otherwise(surrogate)
    )


def name_words(values: DataFrame) -> DataFrame:
    """The words of titled names: ``name``, ``place``, ``identity`` (the word) and ``kind`` (woman or man for given names, surname)."""
    people = values.where("kind = 'person'").select(F.col("identity").alias("name")).distinct()
    words = people.withColumn("words", F.split(F.regexp_replace("name", TITLE, ""), " "))
    given = F.when(F.col("name").rlike(WOMEN), "woman").otherwise("man")
    kind = F.when((F.size("words") > 1) & (F.col("place") == 0), given).otherwise("surname")
    return words.select("name", "words", F.posexplode("words").alias("place", "identity")).withColumn("kind", kind).drop("words")


def _full_names(words: DataFrame, chosen: DataFrame) -> DataFrame:
    """Surrogates of titled names from those of their words."""
    placed = words.join(chosen, ["kind", "identity"]).groupBy("name").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("parts"))
    spelled = F.array_join(F.col("parts.surrogate"), " ")
    return placed.select(F.lit("person").alias("kind"), F.col("name").alias("identity"), F.concat(F.regexp_extract("name", TITLE, 0), spelled).alias("surrogate"))


def choose_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """(kind, identity, surrogate) for distinct identities: no two surrogates of a kind are equal, and none is a real identity."""
    # Few bytes, but much to compute: a fixed number of tasks, which adaptive execution does not merge.
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    waiting = entities.repartition(tasks, "kind", "identity").withColumn("attempt", F.lit(0))
    done = None
    while True:
        tried = cut_lineage(waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("identity"), F.col("attempt"), secret_key)))
        taken = entities.select("kind", F.col("identity").alias("surrogate"), F.lit("").alias("owner"))
        if done is not None:
            taken = taken.unionAll(done.select("kind", "surrogate", F.lit("")))
        # The empty owner comes first: a surrogate already taken is given to nobody else.
        owners = taken.unionAll(tried.select("kind", "surrogate", "identity")).groupBy("kind", "surrogate").agg(F.min("owner").alias("owner"))
        judged = cut_lineage(tried.join(owners, ["kind", "surrogate"]))
        settled = judged.where("owner = identity").select("kind", "identity", "surrogate")
        done = settled if done is None else done.unionAll(settled)
        waiting = judged.where("owner <> identity").select("kind", "identity", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            return done


def replace_personal_data(documents: DataFrame, secret_key: str, text_column: str = "text") -> DataFrame:
    """Replace e-mail and network addresses, phone, card, account and identity numbers, access tokens and titled names.

    All columns are kept; ``text_column`` holds the new text and ``n_replaced`` the
    number of replacements (an existing column of that name is replaced).  One
    entity has the same surrogate in every document, also in another format, and
    different entities have different ones.  Surrogates keep separators, script
    and case, and names the gender of their title.  The same key gives the same
    surrogates for the same documents.  Null and empty texts stay as they are; so do
    repeated rows.
    """
    text = F.col(text_column)
    rows = documents.drop("n_replaced")
    has_any = F.coalesce(text.rlike(SIGNS) & text.rlike(ANY), F.lit(False))
    found = rows.where(has_any).withColumn("_found", F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).withColumn("_key", F.xxhash64(text))
    values = found.select("_key", F.explode(F.array_distinct("_found")).alias("value")).distinct()
    values = cut_lineage(values.withColumn("kind", _kind(F.col("value"))).withColumn("identity", _identity(F.col("kind"), F.col("value"))))
    # Each word of a name is settled by itself, so a surname stays the same with and without a given name.
    words = name_words(values)
    others = values.where("kind <> 'person'").select("kind", "identity")
    chosen = choose_surrogates(others.unionByName(words.select("kind", "identity")).distinct(), secret_key)
    pairs = values.join(chosen.unionByName(_full_names(words, chosen)), ["kind", "identity"]).select("_key", "value", _in_format(F.col("kind"), F.col("value"), F.col("surrogate")).alias("new"))
    maps = pairs.groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("value", "new"))).alias("_new"))
    between = F.split(text, ANY, -1)
    replaced = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.col("_new")[F.get("_found", i)], F.lit("")))), "")
    changed = found.join(maps, "_key").select(*[replaced.alias(c) if c == text_column else F.col(f"`{c}`") for c in rows.columns], F.size("_found").alias("n_replaced"))
    return rows.where(~has_any).withColumn("n_replaced", F.lit(0)).unionByName(changed)
