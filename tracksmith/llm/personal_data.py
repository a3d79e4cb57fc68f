"""Personal data in texts, found by patterns and by votes of weak labelers.

E-mail addresses, network addresses, payment cards and phone numbers follow
fixed patterns and checks.  Secrets such as access tokens have no fixed form:
labelers that look at a candidate's form, the words near it (a gazetteer) and
the way it is introduced each vote on it.  Expectation-maximisation estimates
how reliable each labeler is from how they agree, without labelled data, and a
logistic classifier trained on the resulting odds decides on every candidate.

Everything runs as column expressions; the driver receives only the number of
candidates for each combination of votes and form.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import read_table

#: Patterns by kind, in the order used for spans that start together.  Possessive
#: repeats and the checks before a run keep the search linear in the text's length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words that announce a secret.
GAZETTEER = ("token", "secret", "password", "passwd", "pwd", "key", "apikey", "credential", "credentials", "auth", "bearer")
#: What no ordinary word has: six characters with a letter and a digit among them, six digits, or a sign within.
_UNLIKE_WORDS = (r"""(?=[^\s"']{6})(?:(?=[^\s"'0-9]*+[0-9])(?=[^\s"'A-Za-z]*+[A-Za-z])|(?=(?:[^\s"'0-9]*+[0-9]){6})"""
                 r"""|(?=[A-Za-z0-9]++[@#$%^&*!]++[A-Za-z0-9]))""")
#: Possible secrets: long runs with letters and digits, and what the gazetteer and = or : introduce unless it may be a word.
CANDIDATE = (
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+"
    r"""|(?<=[=:\x20\t"'])(?<=(?<![A-Za-z])(?i:""" + "|".join(GAZETTEER) + r""")["']?[\x20\t]{0,3}[=:]{1,2}[\x20\t]{0,3}["']?)""" + _UNLIKE_WORDS +
    r"""[^\s"'=:][^\s"']*(?<![,;.)\]}>])""")
SECRET = "secret"
KINDS = (*PATTERNS, SECRET)
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: One vote each on a candidate ``c`` with fields ``found`` and ``before`` (the 32 characters before it).
LABELERS = {
    "form": "c.found rlike '^([0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|ghp_[0-9A-Za-z]{30,}|sk-[0-9A-Za-z-]{20,})$'",
    "words": rf"lower(c.before) rlike '(^|[^a-z])({'|'.join(GAZETTEER)})[^a-z]*$'",
    "introduction": r"""c.before rlike '[=:]\\s*["\']?$'""",
    "mixture": "length(regexp_replace(c.found, '[^0-9]', '')) between 0.2 * length(c.found) and 0.8 * length(c.found)",
}
#: Further inputs of the final classifier.
FORM = {"long": "length(c.found) >= 32", "joined": "c.found rlike '[_-]'"}
INPUTS = (*LABELERS, *FORM)
_SPANS = "array<struct<start:int,end:int,found:string>>"


def _located(text: str, pattern: str, present: str) -> Column:
    """Matches of ``pattern`` with their places in code points.

    Splitting by the pattern gives the texts between the matches, so places
    are running sums of lengths.  Texts without ``present`` are not searched.
    """
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr(f"""
        case when not {text} rlike '{present}' then cast(array() as {_SPANS})
             else transform(array(named_struct('found', regexp_extract_all({text}, {quoted}, 0), 'between', split({text}, {quoted}, -1))),
                  p -> aggregate(p.found,
                      named_struct('at', 0, 'k', 0, 'out', cast(array() as {_SPANS})),
                      (a, x) -> named_struct(
                          'at', a.at + length(p.between[a.k]) + length(x), 'k', a.k + 1,
                          'out', concat(a.out, array(named_struct('start', a.at + length(p.between[a.k]),
                                                                  'end', a.at + length(p.between[a.k]) + length(x), 'found', x)))),
                      a -> a.out))[0] end""")


def _digits(x: Column) -> Column:
    return F.regexp_replace(x["found"], "[^0-9]", "")


#: Checks that a pattern's match must pass.
CHECKS = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: x["found"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
    "card": lambda x: F.length(_digits(x)).between(12, 19) & F.call_function("luhn_check", _digits(x)),
    "phone": lambda x: F.length(_digits(x)).between(9, 15),
}


def _secret_inputs(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with its possible secrets (start, end and the classifier's inputs, 0 or 1) in the array ``name``."""
    found = F.transform(_located(text, CANDIDATE, "[0-9][A-Za-z_-]|[A-Za-z_-][0-9]|[=:]"), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["found"].alias("found"),
        F.substring(F.col(text), F.greatest(x["start"] - 31, F.lit(1)), F.least(x["start"], F.lit(32))).alias("before")))
    inputs = ", ".join(f"'{k}', cast({test} as int)" for k, test in (LABELERS | FORM).items())
    return docs.withColumn(name, found).withColumn(
        name, F.expr(f"transform({name}, c -> named_struct('start', c.start, 'end', c.end, {inputs}))"))


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Chance that candidates with the given votes are secrets, by expectation-maximisation.

    Labelers are taken to err independently.  They start, and are held by a
    few imagined candidates, at being right four times in five.
    """
    if not counts:
        return {}
    width = len(next(iter(counts)))
    share, right = 0.5, {True: [0.8] * width, False: [0.2] * width}
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            like = {c: math.prod(p if v else 1 - p for v, p in zip(votes, right[c])) for c in (True, False)}
            chance[votes] = share * like[True] / (share * like[True] + (1 - share) * like[False])
        total = sum(counts.values())
        true = sum(n * chance[v] for v, n in counts.items())
        share = (true + 1) / (total + 2)
        for c, size, prior in ((True, true, 0.8), (False, total - true, 0.2)):
            for k in range(width):
                hits = sum(n * (chance[v] if c else 1 - chance[v]) for v, n in counts.items() if v[k])
                right[c][k] = (hits + 10 * prior) / (size + 10)
    return chance


def fit_classifier(counts: dict[tuple[int, ...], int], chance: dict[tuple[int, ...], float], votes: int,
                   rounds: int = 500) -> list[float]:
    """Intercept and weights of a logistic classifier for the inputs, from soft labels.

    ``counts`` is keyed by all inputs, the first ``votes`` of which are votes.
    """
    width = votes if not counts else len(next(iter(counts)))
    weights, total = [0.0] * (width + 1), max(sum(counts.values()), 1)
    for _ in range(rounds):
        slope = [0.002 * w for w in weights]
        for inputs, n in counts.items():
            x = (1, *inputs)
            z = sum(w * v for w, v in zip(weights, x))
            error = 1 / (1 + math.exp(-max(min(z, 30), -30))) - chance[inputs[:votes]]
            for k, v in enumerate(x):
                slope[k] += n / total * error * v
        weights = [w - 1.5 * s for w, s in zip(weights, slope)]
    return weights


def fit_secret_classifier(docs: DataFrame, text_column: str = "text") -> list[float]:
    """Classifier weights learnt from the votes on all candidates of ``docs``."""
    found = _secret_inputs(docs.select(F.col(text_column).alias("text")).where("text is not null"), "text", "c")
    groups = found.select(F.explode("c").alias("c")).groupBy(*(F.col(f"c.{n}").alias(n) for n in INPUTS)).count().collect()
    counts = {tuple(r[n] for n in INPUTS): r["count"] for r in groups}
    votes = len(LABELERS)
    by_votes: dict[tuple[int, ...], int] = {}
    for inputs, n in counts.items():
        by_votes[inputs[:votes]] = by_votes.get(inputs[:votes], 0) + n
    return fit_classifier(counts, reliabilities(by_votes), votes)


def with_spans(docs: DataFrame, weights: Sequence[float], text_column: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with an array of spans (start, rank of the kind, end, kind), sorted, named ``name``."""
    accepted = {v for v in product((0, 1), repeat=len(INPUTS)) if weights[0] + sum(w * x for w, x in zip(weights[1:], v)) > 0}
    codes = [int("".join(map(str, v)), 2) for v in sorted(accepted)]
    text, secret = f"{name}_text", f"{name}_secret"
    rows = _secret_inputs(docs.withColumn(text, F.coalesce(F.col(text_column), F.lit(""))), text, secret)

    def spans(kind: str, found: Column, keep) -> Column:
        return F.transform(F.filter(found, keep), lambda x: F.struct(
            x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind")))

    present = {"email": "@", "ip": r"[0-9][.][0-9]", "card": "[0-9]", "phone": "[+][0-9]"}
    parts = [spans(kind, _located(text, pattern, present[kind]), CHECKS[kind]) for kind, pattern in PATTERNS.items()]
    code = lambda c: sum((c[n] * (1 << (len(INPUTS) - 1 - k)) for k, n in enumerate(INPUTS)), F.lit(0))
    parts.append(spans(SECRET, F.col(secret), lambda c: code(c).isin(codes) if codes else F.lit(False)))
    return rows.withColumn(name, F.sort_array(F.concat(*parts))).drop(text, secret)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data for every row of ``docs``.

    Spans are written ``kind:start:end`` in code points, the end exclusive.
    ``base_sha256`` is the digest of those found by patterns, ``spans`` holds
    all.  A null text counts as an empty one; ids are passed on as they are,
    null and repeated ones too; other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    found = with_spans(rows, fit_secret_classifier(rows)).drop("text")
    of_kind = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_joined(F.filter("spans", lambda x: x["kind"] != SECRET)), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    Overlapping spans become one, named after the first.  All columns and rows
    stay; null texts stay null.
    """
    rows = with_spans(docs, fit_secret_classifier(docs, text_column), text_column, "_masked_spans")
    text = f"`{text_column}`"
    merged = """
        aggregate(_masked_spans, cast(array() as array<struct<start:int,end:int,kind:string>>), (a, x) ->
            case when size(a) > 0 and x.start < element_at(a, -1).end
                 then concat(slice(a, 1, size(a) - 1), array(named_struct('start', element_at(a, -1).start,
                      'end', greatest(element_at(a, -1).end, x.end), 'kind', element_at(a, -1).kind)))
                 else concat(a, array(named_struct('start', x.start, 'end', x.end, 'kind', x.kind))) end)"""
    masked = f"""
        transform(array({merged}), s -> concat(
            array_join(transform(s, (x, k) -> concat(
                substring({text}, coalesce(get(s, k - 1).end, 0) + 1, x.start - coalesce(get(s, k - 1).end, 0)), '<', x.kind, '>')), ''),
            substring({text}, element_at(s, -1).end + 1)))[0]"""
    return rows.withColumn(text_column, F.expr(f"case when size(_masked_spans) = 0 then {text} else {masked} end")).drop("_masked_spans")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
