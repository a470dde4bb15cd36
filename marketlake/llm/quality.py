"""Rule-based quality filter: a table of thresholds compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.expressions import count_of, let, words, words_in_repeats
from marketlake.llm.tables import SPACE, documents

SYMBOLS = "#*$%&|<>"

#: Frequent function words by language.
STOP_WORDS = {
    "English": "the of and to in a is that it for be with as was by on this are from at or have not",
    "French": "de la le les et des du un une en que qui dans pour par sur est avec",
    "German": "der die das und den von zu mit ist im nicht ein eine auf dem als",
    "Spanish": "de la el los las y del se en que por con para una un no es su lo al",
    "Italian": "il di che la per un non sono",
    "Portuguese": "o de que do da em para com",
    "Dutch": "de het een van en dat niet zijn",
    "Swedish": "och att det som är en på för",
    "Danish": "og at det er en til på af",
    "Finnish": "ja on ei että oli se hän ovat",
    "Polish": "i w na się nie jest do że",
    "Czech": "a v se na je že s to",
    "Romanian": "și de la în a cu pe care",
    "Hungarian": "a az és hogy nem egy is meg",
    "Turkish": "ve bir bu için ile da de olarak",
    "Russian": "и в не на что с по это",
    "Ukrainian": "і в не на що з та це",
    "Greek": "και το να του η της με για",
}
#: A word, or part of one, in a script that none of these languages uses.
OTHER_SCRIPT = r"[\p{L}&&[^\p{IsLatin}\p{IsCyrillic}\p{IsGreek}]]+"


@dataclass(frozen=True)
class Rule:
    """``part`` over ``whole`` (both measures) must lie between ``least`` and ``most``."""

    name: str
    part: str
    whole: str | None
    least: float | None = None
    most: float | None = None

    def broken(self, measure: dict[str, Column]) -> Column:
        """True where the ratio is out of bounds; an undefined ratio breaks nothing."""
        value = measure[self.part].cast("double")
        if self.whole:
            value = value / F.nullif(measure[self.whole], F.lit(0))
        out = F.lit(False)
        if self.least is not None:
            out = out | (value < self.least)
        if self.most is not None:
            out = out | (value > self.most)
        return F.coalesce(out, F.lit(False))


#: A text is rejected if it breaks any of these.
RULES = (
    Rule("too_short", "n_words", None, least=50),
    Rule("repetitive", "n_repeat_words", "n_words", most=0.5),
    Rule("word_length", "word_chars", "n_words", least=2.0, most=15.0),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("few_stop_words", "n_stop_words", None, least=2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
)


def measures(text: Column) -> Column:
    """A struct of the counts that the rules compare; NULL text counts as empty.

    ``n_stop_words`` counts the different stop words of the language that has most of them; it is
    NULL if over half the words are in a script of other languages.  The others count all places.
    """
    text = F.coalesce(text, F.lit(""))
    listed = [F.array(*map(F.lit, line.split())) for line in STOP_WORDS.values()]
    any_language = F.array(*map(F.lit, dict.fromkeys(" ".join(STOP_WORDS.values()).split())))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different")))
    return let(words(text), lambda w: let(of_lines, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        (x.n - x.different).cast("long").alias("n_dup_lines"),
        words_in_repeats(w, 3).cast("long").alias("n_repeat_words"),
        x.n.cast("long").alias("n_lines"),
        F.when(F.regexp_count(text, F.lit(OTHER_SCRIPT)) * 2 <= F.size(w), let(
            F.array_intersect(w, any_language),
            lambda s: F.greatest(*(F.size(F.array_intersect(s, x)) for x in listed)))).cast("long").alias("n_stop_words"))))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with two more columns: ``quality``, a struct of measures, and ``broken_rules``.

    ``broken_rules`` lists the names of the rules that a text breaks; a text is good
    if the list is empty.  NULL and blank texts have no words and are too short.
    Every row is judged by its own text, so repeated rows get equal results.  Columns
    of the same names are replaced.
    """
    # A generator is computed once per row; a struct column would be repeated in each rule.
    kept = [docs[c] for c in docs.columns if c not in ("quality", "broken_rules")]
    measured = docs.select(*kept, F.explode(F.array(measures(docs[text_col]))).alias("quality"))
    named = {f: F.col(f"quality.{f}") for f in measured.schema["quality"].dataType.names}
    return measured.withColumn("broken_rules", F.array_compact(F.array(
        *(F.when(r.broken(named), F.lit(r.name)) for r in rules))))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The measures of every document and whether the rules keep it."""
    judged = apply_rules(documents(spark, source_dir).select("doc_id", "text"))
    q = F.col("quality")
    failed = (q.n_words < 50) | (100 * q.n_repeat_words > 50 * q.n_words)
    return judged.select(
        "doc_id", *(q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (~failed & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")
