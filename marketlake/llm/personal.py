"""Find and redact personal data and credentials.

E-mail and IP addresses, card and phone numbers are found by their format and
confirmed by their rules.  For everything else, generous patterns propose spans, which may
overlap.  A span after a cue, such as "passport", is selected if it has the format that this
cue calls for; boosted trees decide on the others from their make-up and surroundings.  The trees are compiled
to column expressions, so that all texts are scanned by one projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import isqrt
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.expressions import let, places
from marketlake.llm.tables import documents

#: Formats that always count, in order.  Loops are possessive, so that long numbers need no
#: stack, and a match starts only where a run of its characters starts, or where the last
#: match ended, so that long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: Proposals for the trees: words with digits in them that are long or grouped.
CANDIDATE = r"(?<![A-Za-z0-9_/+=.-])(?=[A-Za-z_/+=.-]{0,64}[0-9])[A-Za-z0-9][A-Za-z0-9_/+=.-]{7,}+"
#: Proposals that count after a cue only: IBANs and numbers, which may be in groups, and short passwords.
#: Each comes with a test for texts that can hold any.
NUMBER = (r"(?<![A-Za-z0-9])(?:[A-Z]{2}[0-9]{2}(?:[\x20-]?[A-Z0-9]{4}){2,7}(?:[\x20-]?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
          r"|[A-Za-z]{0,2}[0-9]{2,}+(?:[\x20-][0-9]{2,}+)*+)")
PASSWORD_WORDS = "password|passwd|pwd|passwort|kennwort|mot de passe|contrase\u00f1a|senha"
PASSWORD = r"(?i)(?<=(?:" + PASSWORD_WORDS + r")[\"'`]?(?:\sis)?\W{1,4})(?<=[\s:=\"'`])[^\s\"'`<>,;]{6,}+"
AFTER_CUES = ((r"(?i)ssn|social security|iban|passport|account", NUMBER), ("(?i)" + PASSWORD_WORDS, PASSWORD))
#: Words before a value that say it is one to protect, and the format of such a value.
_TO_VALUE = r"[\"'`]?(?:\s(?:number|no|nr|is))?\W{0,4}$"
CUES = (
    (r"(?i)(?:ssn|social security)" + _TO_VALUE, r"^[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}$"),
    (r"(?i)passport" + _TO_VALUE, r"^[A-Za-z]{0,2}[0-9]{6,9}$"),
    (r"(?i)account" + _TO_VALUE, r"^[0-9](?:[\x20-]?[0-9]){5,16}$"),
    (r"(?i)iban" + _TO_VALUE, r"^[A-Z]{2}[0-9]{2}(?:[\x20-]?[A-Z0-9]){11,30}$"),
    ("(?i)(?:" + PASSWORD_WORDS + ")" + _TO_VALUE, r"^(?=.*[0-9])(?=.*[^0-9.:/-]).{6,}$"),
    (r"(?i)(?:password|passwd|pwd|secret|token|api.?key|access.?key|credential|ssn|iban|passport|account)\W{0,4}$", None),
)
TREES, DEPTH, LEAST_BINS = 8, 3, 32
#: Share of the selected candidates that must be right on the training texts.
PRECISION = 0.95
FEATURES = ("length", "digits", "upper", "hex", "marks", "variety", "quoted", "after_sign", "cue")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """Whether the digits of ``number`` pass the card checksum."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(number), i + 1, F.lit(1)).cast("int") * (i % 2 + 1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def _valid_card(found: Column) -> Column:
    return let(_digits(found), lambda d: F.when(F.length(d).between(14, 19), _luhn(d)).otherwise(F.lit(False)))


def _valid_ip(found: Column) -> Column:
    bare = F.transform(F.split(found, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(bare, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


def _valid_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(10, 15)


def _spans(found: Column, kind: str, rank: int) -> Column:
    return F.transform(found, lambda x: F.struct(
        x.start.alias("start"), F.lit(rank).alias("rank"), x.stop.alias("stop"), F.lit(kind).alias("kind")))


def known_formats(text: Column) -> Column:
    """Confirmed spans of ``KINDS``: an array of ``start, rank, stop, kind`` in that order.

    A cheap test decides per kind whether the text can hold any.
    """
    tests = (("@", EMAIL, None), (r"[0-9]\.[0-9]+\.[0-9]", IP, _valid_ip),
             (r"[0-9](?:[\x20-]?[0-9]){13}", CARD, _valid_card), (r"\+[0-9]", PHONE, _valid_phone))
    found = []
    for rank, (kind, (test, pattern, valid)) in enumerate(zip(KINDS, tests)):
        all_places = places(text, F.lit(pattern))
        kept = F.filter(all_places, _on_text(valid)) if valid else all_places
        found.append(F.when(F.regexp_like(text, F.lit(test)), _spans(kept, kind, rank)).otherwise(
            F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string>>")))
    return F.array_sort(F.concat(*found))


def _on_text(valid):
    return lambda x: valid(x.found)


def _is_token(found: Column) -> Column:
    """Whether ``found`` is long, mixes digits with other characters and has few marks."""
    return (F.length(found) >= 12) & F.regexp_like(found, F.lit("[^0-9]")) & (
        F.regexp_count(found, F.lit("[^A-Za-z0-9]")) < 0.2 * F.length(found))


def _called_for(before: Column, found: Column) -> Column:
    """Whether a cue ends ``before`` and ``found`` has the format that it calls for."""
    return reduce(or_, (F.regexp_like(before, F.lit(cue)) & (
        F.regexp_like(found, F.lit(form)) if form else _is_token(found)) for cue, form in CUES))


def candidates(text: Column) -> Column:
    """Proposed spans with the features that the trees use; ``cue`` is 1 if a cue calls for such a value."""
    def before_of(x: Column) -> Column:
        return F.substring(text, F.greatest(x.start - 23, F.lit(1)), F.least(x.start, F.lit(24)))

    def described(x: Column) -> Column:
        before = before_of(x)
        count = lambda characters: F.regexp_count(x.found, F.lit(characters)).cast("double") / F.length(x.found)
        return F.struct(
            x.start.alias("start"), x.stop.alias("stop"), x.found.alias("found"),
            F.length(x.found).cast("double").alias("length"), count("[0-9]").alias("digits"),
            count("[A-Z]").alias("upper"), count("[0-9a-f]").alias("hex"), count("[^A-Za-z0-9]").alias("marks"),
            F.size(F.array_distinct(F.split(x.found, ""))).cast("double").alias("variety"),
            F.regexp_like(before, F.lit("[\"'`]$")).cast("double").alias("quoted"),
            F.regexp_like(before, F.lit("[=:]\\s*[\"'`]?$")).cast("double").alias("after_sign"),
            _called_for(before, x.found).cast("double").alias("cue"))

    found = places(text, F.lit(CANDIDATE))
    more = [F.when(F.regexp_like(text, F.lit(test)), F.filter(
        places(text, F.lit(pattern)), lambda x: _called_for(before_of(x), x.found))).otherwise(
        F.array().cast("array<struct<start:int,stop:int,found:string>>")) for test, pattern in AFTER_CUES]
    return F.transform(F.array_distinct(F.concat(found, *more)), described)


@dataclass(frozen=True)
class Trees:
    """Boosted trees as nested tuples: a leaf's value, or (feature, threshold, left, right)."""

    trees: tuple = ()
    weights: tuple[float, ...] = ()
    threshold: float = float("inf")

    def margin(self, candidate: Column) -> Column:
        def value(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(candidate[FEATURES[feature]] <= threshold, value(left)).otherwise(value(right))
        return sum((value(t) * w for t, w in zip(self.trees, self.weights)), F.lit(0.0))


def _nested(node):
    if node.numDescendants() == 0:
        return float(node.prediction())
    return (node.split().featureIndex(), float(node.split().threshold()),
            _nested(node.leftChild()), _nested(node.rightChild()))


def boosted(examples: DataFrame) -> Trees:
    """Trees fitted to all ``examples``: rows of ``features, label, weight``.  There are none without both labels."""
    sizes = [r["count"] for r in examples.groupBy("label").count().collect()]
    if len(sizes) < 2:
        return Trees()
    # Spark draws the possible thresholds from at most maxBins * maxBins rows, so this many bins make it read all.
    bins = max(LEAST_BINS, isqrt(sum(sizes)) + 1)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=bins, seed=3, weightCol="weight").fit(examples)
    return Trees(tuple(_nested(t._call_java("rootNode")) for t in model.trees), tuple(model.treeWeights))


def planted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A piece of each text with an invented secret in the middle: ``id, piece, secret``.

    The secrets have the formats of hexadecimal and mixed keys, of keys with a prefix and of
    grouped identifiers.  Half of them follow an assignment, the others stand among words.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    drawn = docs.select(docs[id_col].alias("id"), text.alias("text"), F.xxhash64(docs[id_col], text).alias("h"))
    pick = lambda n, salt: F.pmod(F.xxhash64("h", F.lit(salt)), F.lit(n)).cast("int")
    digest = F.sha2(F.col("h").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", "")
    group = lambda at, n: F.substring(digest, at, n)
    formats = F.array(
        F.substring(digest, F.lit(1), 24 + pick(40, 1)), F.substring(mixed, F.lit(1), 14 + pick(26, 2)),
        F.concat(F.lit("AK"), F.upper(F.substring(mixed, 1, 18))), F.concat(F.lit("sk_live_"), F.substring(mixed, 1, 24)),
        F.concat_ws("-", group(1, 8), group(9, 4), group(13, 4), group(17, 4), group(21, 12)))
    lead = F.get(F.array(*map(F.lit, ("", "", "", "key = ", "\"token\": \"", "secret="))), pick(6, 3))
    at = (F.col("h").bitwiseAND(0xFFFF) % F.greatest(F.length("text"), F.lit(1))).cast("int")
    before = F.regexp_replace(F.substring(F.col("text"), at + 1, F.lit(40)), r"\S*$", "")
    return drawn.select("id", F.get(formats, pick(5, 4)).alias("secret"), before.alias("before"), lead.alias("lead")).select(
        "id", F.concat("before", "lead", "secret", F.lit(" and")).alias("piece"), "secret")


def fit_trees(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Trees:
    """Learn to tell secrets from other words with digits, from the candidates of all texts.

    No table says which words are secrets.  So right examples are the ones that ``planted``
    puts into a piece of each text, and those that a cue before them calls for; wrong ones are all
    other candidates.  Examples with equal features are counted and stand in one row, weighted by
    their number.  A quarter of the examples is kept from the fit and sets the threshold.
    Without both right and wrong examples the trees select nothing.
    """
    found = docs.select(F.inline(candidates(docs[text_col])))
    own = found.withColumn("label", ((F.col("cue") > 0) | (F.col("after_sign") > 0) & _is_token(F.col("found"))).cast("double"))
    invented = planted(docs, id_col, text_col)
    invented = invented.select("secret", F.inline(candidates(F.col("piece")))).filter("found = secret").drop("secret")
    examples = own.unionByName(invented.withColumn("label", F.lit(1.0)))
    held_out = F.pmod(F.xxhash64("found"), F.lit(4)) == 0
    counted = examples.groupBy(*FEATURES, "label", held_out.alias("held_out")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(counted).persist()
    try:
        trees = boosted(rows.filter("not held_out"))
        if not trees.trees:
            return trees
        margins = rows.filter("held_out").select(trees.margin(F.struct(*FEATURES)).alias("m"), "label", "weight").groupBy("m").agg(
            F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right")).orderBy(F.desc("m")).collect()
        threshold, seen, right = float("inf"), 0.0, 0.0
        for row in margins:
            seen, right = seen + row["n"], right + row["right"]
            if right >= PRECISION * seen and row["m"] > 0:
                threshold = row["m"]
        return Trees(trees.trees, trees.weights, threshold)
    finally:
        rows.unpersist()


def _selected(text: Column, trees: Trees) -> Column:
    chosen = F.filter(candidates(text), lambda c: (c.cue > 0) | (trees.margin(c) >= trees.threshold))
    return F.when(F.regexp_like(text, F.lit("[0-9]")), _spans(chosen, "secret", len(KINDS))).otherwise(
        F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string>>"))


def _merged(spans: Column) -> Column:
    """Overlapping spans joined into one; ``spans`` are in order."""
    def step(seen: Column, x: Column) -> Column:
        last = F.get(seen, F.size(seen) - 1)
        longer = F.struct(last.start.alias("start"), last["rank"].alias("rank"),
                          F.greatest(last.stop, x.stop).alias("stop"), last.kind.alias("kind"))
        return F.when(x.start < last.stop, F.array_append(F.slice(seen, 1, F.size(seen) - 1), longer)).otherwise(
            F.array_append(seen, x))
    return F.when(F.size(spans) > 1, F.aggregate(
        F.slice(spans, 2, F.size(spans)), F.slice(spans, 1, 1), step)).otherwise(spans)


def find_personal_data(docs: DataFrame, trees: Trees, text_col: str = "text") -> DataFrame:
    """``docs`` with two more columns, ``known`` and ``personal``: arrays of ``start, rank, stop, kind``.

    ``known`` has the confirmed formats; ``personal`` adds what cues and trees select outside
    of them.  Positions count characters.  NULL and empty texts have none.  Rows are
    judged one by one.  Columns of the same names are replaced.
    """
    kept = [docs[c] for c in docs.columns if c not in ("known", "personal")]
    text = F.coalesce(docs[text_col], F.lit(""))
    found = F.struct(known_formats(text).alias("known"), _selected(text, trees).alias("more"))
    rows = docs.select(*kept, F.explode(F.array(found)).alias("known"))
    known, more = F.col("known.known"), F.col("known.more")
    apart = F.filter(more, lambda m: ~F.exists(known, lambda k: (k.start < m.stop) & (m.start < k.stop)))
    return rows.withColumn("personal", F.array_sort(F.concat(known, _merged(F.array_sort(apart))))).withColumn("known", known)


def redact(docs: DataFrame, trees: Trees, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets."""
    found = find_personal_data(docs, trees, text_col)
    text = F.col(text_col)

    def step(seen: Column, x: Column) -> Column:
        add = F.concat(seen.out, F.substring(text, seen.at + 1, F.greatest(x.start - seen.at, F.lit(0))),
                       F.when(x.start >= seen.at, F.concat(F.lit("["), x.kind, F.lit("]"))).otherwise(F.lit("")))
        return F.struct(add.alias("out"), F.greatest(x.stop, seen.at).alias("at"))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    clean = F.aggregate("personal", start, step, lambda s: F.concat(
        s.out, F.substring(text, s.at + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size("personal") > 0, clean).otherwise(text)).select(docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)), ",")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data and credentials of every document."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    found = find_personal_data(docs, fit_trees(docs))
    return found.select(
        "doc_id", *(F.size(F.filter("known", _is_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(F.col("personal")).alias("spans"))


def _is_kind(kind: str):
    return lambda x: x.kind == kind
