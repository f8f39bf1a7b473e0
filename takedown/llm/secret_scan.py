"""Secret scans with a random forest that removes false findings.

Long runs of key characters are candidates, and so are passwords in addresses and
whatever is assigned to a word such as ``password``, of any length and with any
signs.  Each is described by its length, its characters and how often they change
kind, the share of it that dictionary words cover, signs of a path, the words
beside it, and whether it begins like the keys of a known service.  A random forest trained on labelled findings decides which of them are
secrets.  ``example_findings`` makes a training set of the usual formats for
callers who have no reviewed findings of their own.

Null and empty texts have no candidates; every candidate of a text is judged.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from typing import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words that show up inside identifiers, addresses and placeholders, but hardly in keys.
DICTIONARY = (
    "about admin api app archive article assets backup blog build cache cdn change changeme client code com commit config "
    "content core css data default dev dist doc docs download dummy edu email example fake file files font font forum home "
    "host html http https icon image images img index info insert item javascript json key lib local login mail main media "
    "module name net news node null order org package page pages part password photo placeholder post product project "
    "public readme release report sample script search secret section server service session shop site src static style "
    "table temp template test text thumb token type upload user users util value version video view web wiki www your"
).split()
# Words before a value that speak for a secret, and for something else.
SECRET_WORDS = "token secret password passwd pwd apikey api_key access_key private_key auth authorization bearer credential credentials client_secret key"
OTHER_WORDS = "sha sha1 sha256 md5 checksum digest hash commit revision version build id uuid isbn card account phone order invoice file image href src url see"
# A value in quotes, or up to a space, a quote or the next assignment, after a secret word and a sign between them.
ASSIGNED = (
    rf"""(?<=[=:>]["' ]{{0,3}})(?<=(?<![A-Za-z0-9])(?i:{'|'.join(SECRET_WORDS.split())})["']? {{0,3}}[=:]{{1,2}}>? {{0,2}}["']?)"""
    r"""(?:(?<=")[^"\n]{4,128}(?=")|(?<=')[^'\n]{4,128}(?=')|(?![=:> ])(?:(?![&,;]\w+=)[^\s"'<>]){3,}(?![&,;]\w+=)[^\s"'<>.,;:)\]}])""")
# The password of an address such as scheme://user:password@host.
LOGIN = r"""(?<=:)(?<=://[^\s/:@"'<>]{0,64}:)[^\s/@"'<>]{3,256}(?=@)"""
CANDIDATE = LOGIN + "|" + ASSIGNED + r"|(?<![A-Za-z0-9+/_.\-])[A-Za-z0-9+/_.\-]{16,}+={0,2}"
# How the keys of widely used services begin.
PREFIXES = "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ rk_live_ sk_live_ sk- SG. xoxb- xoxp-".split()
MASK = "[secret]"

FEATURES = ["size", "changes", "digits", "capitals", "marks", "spaces", "variety", "covered", "path", "dots", "assigned", "secret_word", "other_word", "prefix", "login"]


# Candidates whose places are summed one by one; blocks of them are summed first.
BLOCK = 128


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _sums_before(sizes: Column) -> Column:
    """For every element the sum of those before it."""
    add = lambda part: F.aggregate(part, F.lit(0), lambda total, n: total + n)
    of_blocks = lambda s: F.transform(F.sequence(F.lit(0), F.floor(F.size(s) / BLOCK).cast("int")), lambda k: add(F.slice(s, k * BLOCK + 1, F.lit(BLOCK))))
    starts = lambda sums: F.transform(sums, lambda _, k: add(F.slice(sums, F.lit(1), k)))
    return _let(sizes, lambda s: _let(_let(of_blocks(s), starts), lambda start: F.transform(
        s, lambda _, i: F.get(start, F.floor(i / BLOCK).cast("int")) + add(F.slice(s, i - i % BLOCK + 1, i % BLOCK)))))


def _split(text: Column) -> list[Column]:
    """The candidates of a text as ``found``, and what lies around them as ``rest``."""
    return [F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"), F.split(text, CANDIDATE).alias("rest")]


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, n, at, value, before, after)`` for every candidate of every text;
    ``n`` is its number in the text and ``at`` its place in characters, both
    from 0."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where(F.col("text").rlike(CANDIDATE)).select("id", *_split(F.col("text")))
    around = F.transform("found", lambda v, i: F.struct(
        F.length(F.get("rest", i)).alias("gap"), v.alias("value"), F.right(F.get("rest", i), F.lit(48)).alias("before"),
        F.left(F.get("rest", i + 1), F.lit(24)).alias("after")))
    sizes = F.transform("found", lambda v, i: F.length(F.get("rest", i)) + F.length(v))
    placed = rows.select("id", F.posexplode(F.zip_with(
        _sums_before(sizes), around, lambda start, c: F.struct(start.alias("start"), c.alias("c")))).alias("n", "p"))
    return placed.select("id", "n", (F.col("p.start") + F.col("p.c.gap")).alias("at"), "p.c.value", "p.c.before", "p.c.after")


def _has_word(text: Column, words: str) -> Column:
    return text.rlike(rf"(?i)(?<![a-z0-9])(?:{'|'.join(words.split())})(?![a-z0-9])").cast("double")


def describe(found: DataFrame) -> DataFrame:
    """Append the features of each candidate."""
    value, before = F.col("value"), F.col("before")
    size = F.length(value).cast("double")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[^A-Za-z0-9]", "-"), "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0")
    near = F.right(before, F.lit(32))
    return found.withColumns({
        "size": size,
        "changes": F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / size,
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "marks": share("[^A-Za-z0-9]"), "spaces": share(" "),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(32.0)),
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / size,
        "path": (F.regexp_count(value, F.lit("/")) + 2 * before.rlike(r"(?:://|[/@\\])\S*$").cast("int")).cast("double"),
        "dots": F.regexp_count(value, F.lit(r"\.")).cast("double"),
        "assigned": before.rlike(r"""[=:]\s*["']?$""").cast("double"),
        "secret_word": _has_word(near, SECRET_WORDS), "other_word": _has_word(near, OTHER_WORDS),
        "prefix": value.rlike("^(?:" + "|".join(PREFIXES).replace(".", r"\.") + ")[A-Za-z0-9_-]{12}").cast("double"),
        "login": (before.rlike(r"://[^\s/:@]*:$") & F.col("after").startswith("@")).cast("double"),
    })


def example_findings(spark: SparkSession, rows: int = 12000) -> DataFrame:
    """Generated findings, half of them secrets: ``value, before, after,
    is_secret``.  The values are hashes of row numbers, not real credentials."""
    n, digest = F.col("id"), F.sha2(F.col("id").cast("string"), 512)
    pick = lambda salt, *options: F.element_at(F.array(*[o if isinstance(o, Column) else F.lit(o) for o in options]),
                                               (F.pmod(F.xxhash64(n, F.lit(salt)), F.lit(len(options))) + 1).cast("int"))
    coded = F.regexp_replace(F.base64(F.unhex(digest)), r"[\r\n]", "")
    short, word = F.left(digest, F.lit(8)), pick(1, *DICTIONARY[::7])
    secret = pick(2, F.left(digest, F.lit(32)), F.left(digest, F.lit(40)), F.left(digest, F.lit(64)), F.left(coded, F.lit(40)),
                  F.left(coded, F.lit(22)), F.upper(F.left(digest, F.lit(40))), F.concat(F.lit("key_"), F.left(F.regexp_replace(coded, "[+/]", "x"), F.lit(28))))
    keys = pick(3, *SECRET_WORDS.split())
    secret_before = F.concat(pick(4, "and then ", "export ", "", "the of ", "| "), pick(5, keys, F.upper(keys)), pick(6, ' = "', "=", ": ", ' : "', " "))
    digits = F.translate(digest, "abcdef", "123456")
    dashed = F.regexp_replace(F.left(digest, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    other = pick(7, F.left(digits, F.lit(16)), F.concat(word, F.lit("."), pick(8, *DICTIONARY[::5]), F.lit("."), pick(9, "com", "org", "net"), F.left(digits, F.lit(2))),
                 F.concat(F.lit("static/"), word, F.lit("/"), short, F.lit("/index.html")), dashed, F.left(digest, F.lit(40)), F.left(digest, F.lit(64)),
                 F.concat(word, F.lit("-"), pick(10, *DICTIONARY[::3]), F.lit("-"), F.left(digits, F.lit(4)), F.lit(".png")),
                 F.concat(F.lit("your_"), word, F.lit("_token_here_"), F.left(digits, F.lit(2))), F.concat(F.lit("2024-01-"), F.left(digits, F.lit(2)), F.lit("T10.00.00")))
    plain = pick(11, "the ", "of and ", "in ", "| ", "that is. ")
    other_before = F.when(other.rlike("^[0-9a-f]{40,}$"), F.concat(plain, pick(12, *OTHER_WORDS.split()), pick(13, " ", ": ", "="))).otherwise(
        F.concat(plain, pick(14, "", "", "see ", "https://", "id ", "a@", "file: ", "token = ", "key: ")))
    # Keys without digits, and passwords: short, with signs, or made of a word and a number.
    letters, part = F.regexp_replace(F.translate(coded, "0123456789", "QwErTyUiOp"), "[+/=]", "z"), lambda at, size: F.substring(coded, at, size)
    sign = lambda salt: pick(salt, *"!@#$%^&*?-_+")
    bare = F.left(letters, pick(15, 20, 24, 32, 40))
    password = pick(16, F.concat(part(1, 4), sign(17), part(9, 5)), F.concat(part(1, 3), sign(18), part(9, 4), sign(19), part(20, 3)), F.left(coded, F.lit(10)),
                    F.concat(word, F.left(digits, F.lit(4)), sign(20)), F.concat(F.initcap(word), sign(21), F.left(digits, F.lit(3))), F.left(digest, F.lit(12)), F.left(letters, F.lit(12)))
    # Long names and paths without digits, and what else is assigned to such words: plain words, calls and placeholders.
    second, third = pick(22, *DICTIONARY[::3], "river", "number", "window", "garden"), pick(23, *DICTIONARY[::4], "manager", "against", "mountain", "history")
    name = pick(24, F.concat(word, F.initcap(second), F.initcap(third), F.lit("Handler")), F.concat_ws("_", word, second, third, F.lit("name")), F.concat_ws("/", word, second, third, F.lit("index")),
                F.concat_ws("-", word, second, third, F.lit("of")), F.concat(F.lit("get"), F.initcap(word), F.initcap(second), F.lit("By"), F.initcap(third)), F.concat(F.lower(second), F.initcap(word), F.lit("ToNewList")),
                F.concat(F.upper(F.left(letters, F.lit(16))), pick(30, ".", "", "-")), F.lit("internationalization"), F.lit("misunderstandings"), F.lit("----------------------"), F.lit("...................."), F.concat_ws(".", F.lit("www"), second, third, F.lit("com")))
    value = pick(25, word, second, third, F.lit("required"), F.lit("string"), F.lit("none"), F.lit("null"), F.lit("true"), F.lit("Bearer"), F.lit("********"), F.concat(F.lit("${"), F.upper(word), F.lit("}")),
                 F.concat(F.lit("get_"), word, F.lit("()")), F.concat(F.lit("your_"), word), F.concat_ws(" ", F.lit("the"), second, F.lit("of"), third), F.concat_ws(".", word, second))
    assigned = F.concat(pick(26, "and then ", "", "the of "), pick(27, keys, F.initcap(keys)), pick(28, ' = "', "=", ": ", "='"))
    kind, is_secret = F.floor(n / 2) % 4, n % 2 == 0
    secret, secret_before = F.when(kind == 0, bare).when(kind == 1, password).otherwise(secret), F.when(kind == 1, assigned).when(
        (kind == 0) & (F.floor(n / 8) % 2 == 0), pick(29, "the ", "and ", "", "| ")).otherwise(secret_before)
    other, other_before = F.when(kind == 0, name).when(kind == 1, value).otherwise(other), F.when(kind == 1, assigned).otherwise(other_before)
    # Keys of known services without a word before them, and passwords and placeholders in addresses.
    part_of = F.when(kind == 3, F.floor(n / 8) % 4)
    service = F.concat(pick(31, *PREFIXES), F.when(n % 3 == 0, F.upper(F.left(letters, F.lit(16)))).otherwise(F.left(F.regexp_replace(coded, "[+/=]", "x"), pick(32, 16, 20, 36))))
    login = F.concat(pick(33, "see ", "", "url="), pick(34, "postgres", "mysql", "https", "redis", "amqp"), F.lit("://"), pick(35, "", "admin", "root", word), F.lit(":"))
    blank = pick(36, F.lit("password"), F.lit("pass"), F.lit("secret"), F.lit("changeme"), F.concat(F.lit("${"), F.upper(word), F.lit("}")), F.concat(F.lit("your_"), word))
    secret, secret_before = F.when(part_of == 0, service).when(part_of == 1, password).otherwise(secret), F.when(
        part_of == 0, pick(37, "the ", "and ", "", "| ", "id ", "is ")).when(part_of == 1, login).otherwise(secret_before)
    other, other_before = F.when(part_of == 1, blank).otherwise(other), F.when(part_of == 1, login).otherwise(other_before)
    rows = spark.range(0, rows, 1, 1)
    return rows.select(F.when(is_secret, secret).otherwise(other).alias("value"), F.when(is_secret, secret_before).otherwise(other_before).alias("before"),
                       F.when(part_of == 1, "@").otherwise(" ").alias("after"), is_secret.cast("double").alias("is_secret"))


def train(findings: DataFrame, trees: int = 24, depth: int = 7, seed: int = 5) -> PipelineModel:
    """Fit the forest on findings labelled by ``is_secret`` (1 or 0)."""
    rows = describe(findings.where("value is not null and is_secret is not null").na.fill("", ["before", "after"]))
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed)
    return PipelineModel([features, forest.fit(features.transform(rows))])


def find_secrets(docs: DataFrame, id_col: str, text_col: str, model: PipelineModel, least: float = 0.5) -> DataFrame:
    """``(id, n, at, value, probability)`` of the candidates judged to be secrets."""
    judged = model.transform(describe(candidates(docs, id_col, text_col)))
    judged = judged.withColumn("probability", vector_to_array("probability")[1])
    return judged.where(F.col("probability") >= least).select("id", "n", "at", "value", "probability")


def mask(docs: DataFrame, id_col: str, text_col: str, found: DataFrame) -> DataFrame:
    """The documents with ``[secret]`` in place of every secret found in them.

    The same characters elsewhere in a text stay, and so does a row that shares
    its id with another but not the secret.
    """
    secrets = found.groupBy(F.col("id").alias("_id")).agg(F.collect_set(F.struct("n", "value")).alias("_secrets"))
    rows = docs.join(secrets, docs[id_col].cast("long") == F.col("_id"), "left")
    text = F.col(text_col).cast("string")
    values, rest = _split(text)
    kept = F.transform(values, lambda v, n: F.when(F.array_contains("_secrets", F.struct(n.alias("n"), v.alias("value"))), F.lit(MASK)).otherwise(v))
    masked = F.array_join(F.flatten(F.zip_with(rest, kept, lambda r, v: F.array(r, F.coalesce(v, F.lit(""))))), "")
    return rows.withColumn(text_col, F.when(F.col("_secrets").isNull(), F.col(text_col)).otherwise(masked)).drop("_id", "_secrets")
