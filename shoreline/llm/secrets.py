"""Secret scanning with a random forest that removes false positives.

Candidates are values given to a credential's name, passwords in URLs, keys with a known
prefix and any long token with a digit: keys, tokens and passwords, but also card numbers,
checksums, identifiers, placeholders and code.  A forest judges each candidate by its
length, character transitions, dictionary coverage, the path it was found under and the
words before it.  Everything runs as DataFrame expressions: the trained trees become one SQL
expression that is evaluated next to the text, so texts are neither moved nor joined.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PASSWORD = r"passw(?:or)?d|passphrase|passcode|(?<![A-Za-z])pass|pwd"
NAME = rf"{PASSWORD}|secret|token|key|credentials?|auth"
#: What stands between a name and its value, as in ``name = ``, ``"name": `` and ``<name>``.
SIGN = r"""(?:[_\-]?[0-9]{1,3})?[\\"'\])]{0,3}[ \t]{0,3}[=:>]{1,2}[ \t]{0,3}"""
PREFIXED = (r"A[KS]IA[A-Z0-9]{12,}|gh[opsur]_[A-Za-z0-9]{16,}|github_pat_\w{16,}|glpat-[\w\-]{16,}|[rs]k_(?:live|test)_[A-Za-z0-9]{8,}"
            r"|sk-[\w\-]{20,}|xox[a-z]-[A-Za-z0-9\-]{8,}|AIza[\w\-]{16,}|(?:npm|hf)_[A-Za-z0-9]{16,}"
            r"|SG\.[\w\-]{16,}\.[\w\-]{16,}|eyJ[\w\-]{8,}\.[\w\-]+(?:\.[\w\-]+)?")
#: The first of these that fits at a place is the candidate.  The short look behind comes first, as it rules out most places.
CANDIDATE = "|".join([
    # the password of scheme://user:password@host
    r"""(?<=:)(?<=://[^\s/:@]{0,99}:)[^\s/"'<>]+(?=@[\w\[])""",
    # quoted values; spaces only in passwords, and only if no longer token is among the words
    *(rf"(?<={q})(?<=(?i:{NAME}){SIGN}{q})(?!\w{{1,16}}://)(?:\\.|[^{q}\\\s])+(?={q})"
      rf"|(?<={q})(?<=(?i:{PASSWORD}){SIGN}{q})(?![^{q}\n]*(?:://|[A-Za-z0-9+/_\-]{{16}}))[^{q}\\\n]{{1,80}}(?={q})" for q in "\"'"),
    # other values, up to a space, quote, closing tag or next parameter, without the punctuation that follows
    rf"""(?<=[=:>\s"'])(?<=(?i:{NAME}){SIGN}\\?["']?)(?!\w{{1,16}}://|[=:>])"""
    r"""(?:[^\s"'\\<&]|\\[^\s"']|<(?!/)|&(?!\w{1,32}=))+(?<![,;.)\]}])""",
    rf"(?<![A-Za-z0-9])(?:{PREFIXED})",
    r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}+={0,2}",
])
MASK = "[SECRET]"
CONTEXT = 40
#: Ordinary words of identifiers, placeholders and remarks, longest first where one contains another.
WORDS = ("administrator", "placeholder", "undefined", "required", "optional", "missing", "invalid", "expired", "string",
         "forgot", "please", "reset", "enter", "false", "click", "empty", "basic", "none", "null", "true", "must", "type",
         "production", "development", "introduction", "password", "username",
         "changeme", "version", "chapter", "section", "article", "example", "default", "release", "account", "customer",
         "product", "request", "service", "session", "summary", "sample", "secret", "number", "report", "server",
         "backup", "order", "image", "admin", "token", "dummy", "guide", "table", "index", "local", "value", "your",
         "page", "test", "user", "data", "file", "part", "item", "name", "here", "this", "key", "the", "and", "for")


def _sql(pattern: str) -> str:
    """A pattern as it stands in a SQL string."""
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


FEATURES = {
    "length": "length(c.value)",
    "digits": "length(regexp_replace(c.value, '[^0-9]', '')) / length(c.value)",
    "letter_digit": "regexp_count(c.value, '(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]') / length(c.value)",
    "case_change": "regexp_count(c.value, '(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]') / length(c.value)",
    "spoken": "regexp_count(lower(c.value), '[aeiou][b-df-hj-np-tv-z]|[b-df-hj-np-tv-z][aeiou]') / length(c.value)",
    "repeats": r"regexp_count(c.value, '(.)(?=\\1)') / length(c.value)",
    "separators": "regexp_count(c.value, '[-_/+]') / length(c.value)",
    "capitals": "length(regexp_replace(c.value, '[^A-Z]', '')) / length(c.value)",
    "dictionary": f"1 - length(regexp_replace(lower(c.value), '{'|'.join(WORDS)}', '')) / length(c.value)",
    "path": "cast(lower(c.path) rlike 'test|example|sample|fixture|docs?/' as int)",
    "named_secret": rf"cast(c.before rlike '(?i:{_sql(NAME)})[_\\-]?[0-9]{{0,3}}\\W{{0,8}}$' as int)",
    "named_password": rf"cast(c.before rlike '(?i:{_sql(PASSWORD)})[_\\-]?[0-9]{{0,3}}\\W{{0,8}}$' as int)",
    "in_url": r"cast(c.before rlike '://[^\\s/:@]*:$' as int)",
    "prefixed": f"cast(c.value rlike '^(?:{_sql(PREFIXED)})$' as int)",
    "code": r"cast(c.value rlike '^[$%<{(\\[*]|^[A-Za-z_.]+[(\\[.]|^(.)\\1*$' as int)",
    "letters": "cast(c.value rlike '^[A-Za-z]+$' as int)",
    "named_other": r"cast(lower(c.before) rlike '(commit|checksum|sha\\d*|md5|hash|card|isbn|id|uuid|ref|order)\\W{0,6}$' as int)",
    "assigned": r"""cast(c.before rlike '[=:]\\s*["\']?$' as int)""",
}


def labelled_findings(spark: SparkSession, rows: int = 12000) -> DataFrame:
    """Labelled candidates to learn from: ``(value, before, path, label)``.

    The values are made up from hashes of row numbers.  Secrets are provider keys in any
    context, passwords in URLs and values given to a credential's name; the rest are card
    numbers, checksums, identifiers, placeholders, remarks, code and slugs.
    """
    h = "sha2(cast(id as string), 256)"
    upper = f"translate(upper(substr({h}, 1, 32)), '01890', 'GHJKG')"
    mixed = f"translate(base64(unhex({h})), '=', '')"
    letters = f"translate({mixed}, '0123456789+/', 'ghkmpqrtwxyz')"
    short = "cast(6 + id div 32 % 9 as int)"

    def one(salt: int, *values: str) -> str:
        return f"element_at(array({', '.join(map(repr, values))}), cast(1 + pmod(xxhash64(id, {salt}), {len(values)}) as int))"

    sign = one(1, "=", ' = "', ": ", ": '", '": "')
    password = f"concat({one(2, 'password', 'db_pass', 'PASSWD', 'pwd', 'passphrase')}, {sign})"
    other = f"concat({one(3, 'token', 'secret', 'api_key', 'auth_token', 'SECRET_KEY', 'the key')}, {sign})"
    name = f"if(xxhash64(id, 4) % 2 = 0, {password}, {other})"
    url = f"concat({one(5, 'see ', 'url = ', '')}, {one(6, 'https', 'postgres', 'redis', 'ftp')}, '://', {one(7, 'admin', 'app', '', 'root')}, ':')"
    word, then, last = (one(n, *WORDS) for n in (8, 9, 10))
    title = ("History", "river", "Mountain", "of", "green", "Berlin", "letters", "people", "Station", "music", "north", "Garden", "winter")
    plain = f"concat_ws({one(23, '_', '-')}, {one(24, *title)}, {one(25, *title)}, {one(26, *title)}, {one(27, *title)}, 1900 + id % 130)"
    prefix = one(11, "ghp_", "sk_live_", "glpat-", "hf_", "npm_", "AIza", "xoxb-")
    cases = [
        (f"concat('AKIA', substr({upper}, 1, 16))", "'and then '", 1),
        (f"concat('AKIA', substr({upper}, 1, 16))", name, 1),
        (f"concat('AKIA', translate(substr({upper}, 1, 16), '234567', 'MNPQRS'))", "'and then '", 1),
        (f"concat({prefix}, substr({mixed}, 1, 34))", "'see '", 1),
        (f"concat({prefix}, substr({letters}, 1, 24))", one(30, "with ", "token ", "in "), 1),
        (f"concat({prefix}, lower(substr({letters}, 1, cast(16 + id div 32 % 20 as int))))", one(31, "with ", "token ", "in "), 1),
        (f"substr({h}, 1, 40)", name, 1),
        (f"substr({h}, 1, cast(16 + id div 32 % 9 as int))", name, 1),
        (f"substr({mixed}, 1, 40)", name, 1),
        (f"substr({h}, 5, 32)", name, 1),
        (f"concat(substr({mixed}, 1, {short}), '7q')", name, 1),
        (f"concat(lower(substr({letters}, 1, 6)), id % 100, 'x')", password, 1),
        (f"concat(substr({mixed}, 1, 5), {one(12, '!', '@', '#', '$', '.', ',', '&')}, substr({mixed}, 6, {short}), {one(13, '!', '?', '*', '')})", name, 1),
        (f"lower(substr({letters}, 1, {short}))", password, 1),
        (f"substr(cast(conv(substr({h}, 1, 15), 16, 10) as string), 1, {short})", password, 1),
        (f"concat_ws(' ', lower(substr({letters}, 1, 6)), lower(substr({letters}, 7, 5)), lower(substr({letters}, 12, 7)))", password, 1),
        (f"concat(substr({mixed}, 1, {short}), {one(14, '!', '', '7', '$')})", url, 1),
        (f"lower(substr({letters}, 1, {short}))", url, 1),
        (f"substr(cast(conv(substr({h}, 1, 15), 16, 10) as string), 1, 16)", "'of the '", 0),
        (f"substr({h}, 1, 40)", one(15, "commit ", "sha1: ", "checksum ", "in "), 0),
        (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), substr({h}, 17, 12))", "'id '", 0),
        (f"concat({word}, '-', {then}, '-', 'example-', id)", name, 0),
        (f"concat({word}, '-introduction-', {then}, '-', id)", "'read '", 0),
        (f"concat('xxxxxxxxxxxxxxxx', id % 10)", name, 0),
        (f"concat('+', rpad(cast(id as string), 15, '4805476200170562'))", "'call '", 0),
        (f"concat('/', {word}, '/', {then}, '/', {last}, '/', id)", "'at '", 0),
        (f"concat({one(28, 'org/wiki/', 'com/news/', 'net/', '')}, {plain})", one(29, "https://en.site.", "see ", "www.site."), 0),
        (word, f"if(id div 32 % 3 = 0, {url}, {name})", 0),
        (f"concat({word}, {one(16, '_', '-', '', ' ')}, {then})", name, 0),
        (f"lower(substr({letters}, 1, {short}))", other, 0),
        (f"lower({one(32, *title, 'simply', 'never', 'found', 'open')})", other, 0),
        (f"substr(cast(conv(substr({h}, 1, 15), 16, 10) as string), 1, cast(1 + id div 32 % 6 as int))", other, 0),
        (f"concat({one(17, '$', '${', '<', '%(', '{{', '{')}, {one(18, 'DB_', 'my', '', 'app_')}, {word}, {one(19, '}', '>', ')s', '')})", name, 0),
        (f"concat({one(20, 'os.', 'get_', 'request.', 'self.', 'config.')}, lower(substr({letters}, 1, {short})), {one(21, '(', '(x', '[')})", name, 0),
        (f"repeat({one(22, '*', 'x', '.', '-', 'X')}, {short})", name, 0),
    ]
    pick = lambda i: "case " + " ".join(f"when id % {len(cases)} = {n} then {c[i]}" for n, c in enumerate(cases)) + " end"
    return spark.range(0, rows, 1, 2).selectExpr(
        f"{pick(0)} as value", f"{pick(1)} as before",
        "if(id div 7 % 9 = 0, 'docs/example', concat('src', id % 20)) as path", f"{pick(2)} as label")


def train_forest(findings: DataFrame, trees: int = 25, depth: int = 7) -> str:
    """Train on labelled findings ``(value, before, path, label)``; returns the trees as one SQL expression.

    The expression reads a struct ``f`` of the features and gives the share of trees that
    vote for a secret.  Both labels must occur.
    """
    seen = findings.select(F.struct("value", "before", "path").alias("c"), F.col("label").cast("double").alias("label"))
    seen = seen.selectExpr("label", *[f"cast({e} as double) as {n}" for n, e in FEATURES.items()])
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(seen).select("features", "label")
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=3).fit(data)
    names, votes, lines = list(FEATURES), [], iter(model.toDebugString.splitlines())

    def node() -> str:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return str(int(float(line.split()[-1])))
        feature, bound = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)
        return f"if(f.{names[int(feature)]} <= {bound}D, {low}, {node()})"

    for line in lines:
        if line.strip().startswith("Tree"):
            votes.append(node())
    return f"({' + '.join(votes)}) / {len(votes)}D"


def _judged(forest: str, path: str | None, threshold: float) -> Column:
    """The candidates ``_values`` with their probability; ``_between`` holds the text around them."""
    place = f"coalesce(cast({path} as string), '')" if path else "''"
    found = F.expr(f"""
        transform(
            transform(
                transform(_values, (v, i) -> struct(
                    v as value, right(concat(if(i > 0, _values[i - 1], ''), _between[i]), {CONTEXT}) as before, {place} as path)),
                c -> struct(c.value as value, struct({', '.join(f'cast({e} as double) as {n}' for n, e in FEATURES.items())}) as f)),
            s -> named_struct('value', s.value, 'probability', {forest.replace('f.', 's.f.')}))""")
    return F.transform(found, lambda c: c.withField("is_secret", c["probability"] >= threshold))


def scan(docs: DataFrame, forest: str, text: str = "text", path: str | None = "source", threshold: float = 0.5) -> DataFrame:
    """Add ``findings`` (value, probability, is_secret per candidate, in order) and ``redacted``.

    ``redacted`` is the text with every secret replaced by a mask and nothing else
    changed.  A NULL text has NULL for both; a text without candidates has none and stays
    as it is.  A NULL path counts as empty.  Columns of these names are replaced.
    """
    marked = docs.withColumns({"_between": F.expr(f"split(`{text}`, '{_sql(CANDIDATE)}', -1)"),
                               "_values": F.expr(f"regexp_extract_all(`{text}`, '{_sql(CANDIDATE)}', 0)")})
    marked = marked.withColumn("findings", _judged(forest, f"`{path}`" if path else None, threshold)).drop("_values")
    rest = F.transform("findings", lambda c, i: F.concat(F.when(c["is_secret"], F.lit(MASK)).otherwise(c["value"]),
                                                        F.get("_between", i + 1)))
    return marked.withColumn("redacted", F.when(F.exists("findings", lambda c: c["is_secret"]), F.concat(
        F.get("_between", F.lit(0)), F.array_join(rest, ""))).otherwise(F.col(text)))


def secrets(docs: DataFrame, forest: str, doc_id: str = "doc_id", text: str = "text", path: str | None = "source",
            threshold: float = 0.5) -> DataFrame:
    """One row per secret: doc_id, occurrence (from 0), start (characters before it), length, sha256, probability.

    The secret itself isn't repeated; its hash tells equal ones.  Rows that repeat an id
    are scanned one by one.
    """
    marked = scan(docs, forest, text, path, threshold).where(F.exists("findings", lambda c: c["is_secret"]))
    gap = F.transform("findings", lambda c, i: F.struct(c["value"].alias("value"), c["probability"].alias("probability"),
                                                       c["is_secret"].alias("is_secret"),
                                                       F.length(F.get("_between", i)).alias("gap")))
    each = marked.select(F.monotonically_increasing_id().alias("row"), doc_id, gap.alias("gaps")).select(
        "row", doc_id, F.posexplode("gaps").alias("n", "c"))
    before = "sum(c.gap + length(c.value)) over (partition by row order by n) - length(c.value)"
    return each.withColumn("start", F.expr(before)).where("c.is_secret").select(
        doc_id, F.col("n").alias("occurrence"), "start", F.length("c.value").cast("long").alias("length"),
        F.sha2("c.value", 256).alias("sha256"), "c.probability")
