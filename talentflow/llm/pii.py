"""Personal data in texts, found by weak supervision.

Patterns give candidate spans. Three kinds of labelers vote on each: regular
expressions on its form, gazetteers of words and numbers known for what they
are, and cues in its context. No labeler is trusted beforehand:
expectation-maximisation estimates from all votes how reliable each is, and a
logistic classifier trained on those estimates decides about the spans. Votes
and features are a few bits, so both are fitted on counts of their patterns,
whatever the size of the corpus. Spans whose form leaves no doubt are kept as
they are. Texts are handled by DataFrame expressions only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Patterns of sure spans. Repetitions are possessive: they can't be left half
# way, and Java needs no stack for them however long the match.
_NAME = r"A-Za-z0-9._%+-"
BASE = {
    "email": rf"(?:\G|(?<![{_NAME}]))[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_TOKEN = r"A-Za-z0-9_/+=-"
_STREET = r"Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Dr|Court|Ct|Way|Place|Pl|Square|Sq|Terrace"
# Patterns of candidates that need a decision.
CANDIDATES = {
    "email": rf"(?i)(?<![{_NAME}])[{_NAME}]++ ?[\[(] ?at ?[\])] ?[A-Z0-9-]++(?: ?[\[(] ?dot ?[\])] ?[A-Z0-9-]++)++",
    "phone": r"(?<![0-9+(.-])(?<![0-9+] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])(?![.-][0-9])",
    "address": rf"(?<![0-9A-Za-z.,])[0-9]{{1,5}}[A-Za-z]? (?:[A-Z][a-z]++ ){{1,3}}(?:{_STREET})\b"
               r"(?:,? (?:Apt|Suite|Unit)\.? [0-9A-Z]++)?(?:, [A-Z][a-z]++(?: [A-Z][a-z]++)?+,? (?:[A-Z]{2} )?[0-9]{5})?",
    "name": r"(?=\p{Lu}\p{Ll})(?<= )(?<=\b(?:Mr|Mrs|Ms|Dr|Prof)\.? |\b[Nn]ame(?: is|:) |\bDear )\p{Lu}\p{Ll}++(?: \p{Lu}\.)?(?:[ -]\p{Lu}\p{Ll}++)++",
    "secret": rf"(?<=[:= \"'])(?<=(?i:password|passwd|passphrase|pwd) ?[:=] ?[\"']?)[^\s\"']{{6,}}+"
              rf"|(?<![.@{_TOKEN}])(?=[A-Za-z_/+=-]*+[0-9])(?=[0-9_/+=-]*+[A-Za-z])[{_TOKEN}]{{16,}}+",
}
# A cheap test that every text with such a candidate passes.
_MAY_HOLD = {
    "email": r"(?i)[\[(] ?at ?[\])]",
    "phone": r"[0-9]{3}[ .-][0-9]{4}",
    "address": rf"[a-z] (?:{_STREET})\b",
    "name": r"\b(?:Mr|Mrs|Ms|Dr|Prof|[Nn]ame|Dear)\b",
    "secret": rf"(?i:passw|passphrase|pwd)|[{_TOKEN}]{{16}}",
}
#: Characters before a candidate in which labelers look for cues.
CONTEXT = 24

# What the labelers go by: the form of a candidate, known words and numbers in
# it, and cues for and against in what stands before.
_FORM = {
    "email": r"(?i)dot ?[\])] ?[a-z]{2,6}$",
    "phone": r"^\([2-9]|^[2-9][0-9]{2}([ .-])[2-9][0-9]{2}\1",
    "address": r"[0-9]{5}$|(?:Apt|Suite|Unit)\b",
    "name": r"^\S+(?: \p{Lu}\.)? \S+$",
    "secret": r"^(?=.*[0-9].*[0-9])(?=.*[a-z].*[A-Z]|.*[A-Z].*[a-z])[^/]*+(?:/[^/]*+)?+$|[0-9][a-z]+[0-9]+[a-z]+[0-9]|[!$%^&*?#@]",
}
_KNOWN = {
    "email": r"(?i)(?:gmail|yahoo|hotmail|outlook|mail|example)|(?:com|org|net|edu|de|fr|es|uk)$",
    "phone": r"^\(?(?:800|888|877|866|212|213|310|312|415|555|617|646|702|718|917)\)?|555[ .-][0-9]{4}$",
    "address": r"\b(?:Main|Oak|Park|Elm|Maple|Cedar|Pine|Washington|Lake|Hill|Church|High|Station|Mill|King|Queen|Broad|Market)\b",
    "name": r"^(?:James|John|Robert|Michael|David|William|Mary|Maria|Anna|Linda|Susan|Sarah|Laura|Peter|Paul|Thomas|Daniel|Jose|Juan|Carlos"
            r"|Pierre|Jean|Marie|Hans|Klaus|Emma|Julia|Ahmed|Mohammed|Fatima|Wei|Li|Yuki|Ivan|Olga|Elena|Jane|Alice|Karen|Lisa|Mark)\b",
    "secret": r"^(?:AKIA|ASIA|AIza|eyJ|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk[-_]|pk_|rk_|hf_|npm_)",
}
_CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|address|kontakt|correo|courriel)\b[^.\n]*$",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|contact|ring|telefon|tel[eé]fono|t[eé]l[eé]phone)\b[^.\n]*$",
    "address": r"(?i)\b(?:address|live[sd]?|living|home|ship|deliver|mail|send|resid\w+|moved|visit)\b[^.\n]*$",
    "name": r"(?i)\b(?:name|dear|patient|customer|client|contact|applicant|mrs?|ms|dr)\b[^\n]*$",
    "secret": r"(?i)(?:passw|passphrase|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer|login)[^\n]*$",
}
_AGAINST = {
    "address": r"(?i)\b(?:page|section|chapter|figure|table|scene|since|in)\b[^.\n]{0,3}$",
    "name": r"(?i)\b(?:file|brand|product|company|song|film|book|class)\b[^.\n]*$",
    "secret": r"(?i)(?:\b(?:sha[0-9-]*|md5|hash|commit|checksum|digest|uuid|id|version|revision|doi|isbn|file|branch)\b[^.\n]{0,6}|[:/.#?&]/*)$",
} | dict.fromkeys(("email", "phone"), r"(?i)\b(?:id|isbn|order|version|invoice|serial|part|no|ticket|total)\b[^.\n]{0,6}$")
#: Order of spans in results.
ALL_KINDS = (*KINDS, "address", "name", "secret")
#: Numbers that are summed at once; see ``_running_totals``.
_BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, also where lambdas read it."""
    return F.transform(F.array(value), use)[0]


def _running_totals(sizes: Column) -> Column:
    """The sum of each number and all before it.

    Arrays grow by copying, so totals are made in blocks, then moved by what
    comes before their block. This keeps texts with very many matches cheap.
    """
    add = lambda out, x: F.concat(out, F.array(F.element_at(out, -1) + x))
    zero = F.array(F.lit(0))

    def join(blocks: Column) -> Column:
        before = F.aggregate(blocks, zero, lambda out, b: add(out, F.element_at(b, -1)))
        moved = F.zip_with(blocks, before, lambda b, o: F.transform(F.slice(b, F.lit(2), F.size(b)), lambda x: x + o))
        return F.flatten(F.filter(moved, lambda b: b.isNotNull()))

    return _with(sizes, lambda all_: _with(
        F.transform(F.sequence(F.lit(1), F.size(all_) + 1, F.lit(_BLOCK)), lambda i: F.aggregate(F.slice(all_, i, F.lit(_BLOCK)), zero, add)), join))


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """array<struct<kind, start, end, value, gap>>: matches, their places in code points, and what lies before each.

    What lies between matches gives the places: splitting and extracting by
    the same pattern take the same matches.
    """
    pairs = F.filter(F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                                lambda v, g: F.struct(v.alias("value"), g.alias("gap"))), lambda p: p["value"].isNotNull())

    def place(p: Column, end: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"), p["gap"].alias("gap"))

    return _with(pairs, lambda all_: F.zip_with(all_, _running_totals(F.transform(all_, lambda p: F.length(p["gap"]) + F.length(p["value"]))), place))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """From the right, every second digit is doubled, and its digits are added; the sum ends in 0."""
    places = F.sequence(F.lit(1), F.length(digits))
    reverse = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(reverse, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of a sure pattern is what it looks like."""
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return F.when((F.length(value) >= 16) & F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _hint(kind: str, text: Column) -> Column:
    """A cheap test that every text with such a match passes."""
    return {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")),
            "ip": text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), "card": text.rlike(r"[0-9](?:[ -]?[0-9]){15}")}[kind]


def sure_spans(text: Column) -> Column:
    """Spans whose form leaves no doubt, by kind in the order of ``KINDS``, then by place."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def of(kind: str) -> Column:
        spans = F.filter(_spans(text, BASE[kind], kind), lambda s: _holds(kind, s["value"]))
        return F.when(_hint(kind, text), F.transform(spans, lambda s: s.dropFields("gap"))).otherwise(none)

    return F.concat(*map(of, KINDS))


def candidate_spans(text: Column) -> Column:
    """Spans that may be personal data, with the characters ``before`` each, back to the last but one of its kind at most."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def look_back(spans: Column) -> Column:
        last = lambda i, field: F.coalesce(F.get(spans, i - 1)[field], F.lit(""))
        return F.transform(spans, lambda s, i: s.dropFields("gap").withField(
            "before", F.substring(F.concat(last(i, "gap"), last(i, "value"), s["gap"]), -CONTEXT, CONTEXT)))

    return F.concat(*[F.when(text.rlike(_MAY_HOLD[k]), _with(_spans(text, CANDIDATES[k], k), look_back)).otherwise(none) for k in CANDIDATES])


def votes(span: Column) -> Column:
    """What the labelers say of a candidate: 1 personal, -1 not, 0 nothing.

    In order: form, gazetteer, cue before it, warning before it.
    """
    def fits(patterns: dict[str, str], part: str) -> Column:
        return F.coalesce(*[F.when(span["kind"] == k, span[part].rlike(p)) for k, p in patterns.items()])

    return F.array(F.when(fits(_FORM, "value"), 1).otherwise(-1), F.when(fits(_KNOWN, "value"), 1).otherwise(0),
                   F.when(fits(_CUES, "before"), 1).otherwise(0), F.when(fits(_AGAINST, "before"), -1).otherwise(0))


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is personal, for each pattern of votes, by expectation-maximisation.

    Labelers are taken to err independently. The first guess is the majority.
    """
    belief = {p: min(0.9, max(0.1, 0.5 + 0.2 * sum(p))) for p in patterns}
    for _ in range(rounds if patterns else 0):
        total = sum(patterns.values())
        yes = sum(n * belief[p] for p, n in patterns.items())
        prior = (yes + 1) / (total + 2)
        says = {}
        for j in range(len(next(iter(patterns)))):
            for vote in (-1, 0, 1):
                with_vote = [(belief[p], n) for p, n in patterns.items() if p[j] == vote]
                lean = 1.0 + vote * 0.5  # a labeler is taken to be better than chance
                says[j, vote] = ((sum(b * n for b, n in with_vote) + lean) / (yes + 3),
                                 (sum((1 - b) * n for b, n in with_vote) + 2 - lean) / (total - yes + 3))
        for p in belief:
            odds = math.log(prior / (1 - prior)) + sum(math.log(says[j, v][0] / says[j, v][1]) for j, v in enumerate(p))
            belief[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def train_classifier(patterns: dict[tuple[int, ...], int], belief: dict[tuple[int, ...], float], rounds: int = 400) -> list[float]:
    """Weights (constant first) of a logistic classifier on the votes, fitted to the beliefs."""
    width = len(next(iter(patterns), ()))
    weights, total = [0.0] * (width + 1), max(1, sum(patterns.values()))
    for _ in range(rounds):
        slope = [0.0] * (width + 1)
        for p, n in patterns.items():
            x = (1, *p)
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - belief[p]
            slope = [s + n * error * v for s, v in zip(slope, x)]
        weights = [w - 1.5 * (s / total + 1e-3 * w) for w, s in zip(weights, slope)]
    return weights


def fit_span_classifier(docs: DataFrame, text: str = "text") -> dict[str, list[float]]:
    """Weights for ``find_personal_data`` by kind, from the candidates of all documents.

    Labelers are judged for each kind apart, as a cue that is sure for one may mislead for another.
    """
    each = docs.select(F.explode(candidate_spans(F.coalesce(F.col(text), F.lit("")))).alias("span")).select("span.kind", votes(F.col("span")).alias("v"))
    patterns: dict[str, dict[tuple[int, ...], int]] = {}
    for r in each.groupBy("kind", "v").agg(F.count(F.lit(1)).alias("n")).collect():
        patterns.setdefault(r["kind"], {})[tuple(r["v"])] = r["n"]
    return {k: train_classifier(p, estimate_reliability(p)) for k, p in patterns.items()}


def find_personal_data(docs: DataFrame, weights: dict[str, list[float]], text: str = "text") -> DataFrame:
    """The rows with ``base_spans`` and ``spans`` (kind, start, end, value); columns of these names are replaced.

    Places count code points; ends are exclusive. ``spans`` adds to the sure
    ones the candidates that the classifier accepts and that overlap none of
    them; kinds without weights add nothing. Spans are in the order of
    ``ALL_KINDS``, then by place. Null and empty texts have no spans.
    """
    own = [c for c in docs.columns if c not in ("base_spans", "spans")]
    value = F.coalesce(F.col(text), F.lit(""))

    def accepted(span: Column) -> Column:
        def score(said: Column) -> Column:
            sums = [F.when(span["kind"] == k, sum((F.lit(x) * said[i] for i, x in enumerate(w[1:])), F.lit(w[0]))) for k, w in weights.items()]
            return F.coalesce(*sums, F.lit(-1.0))
        return _with(votes(span), score) > 0

    found = docs.select(*own, sure_spans(value).alias("base_spans"), F.filter(candidate_spans(value), accepted).alias("_more"))
    more = F.filter("_more", lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    rank = F.array(*map(F.lit, ALL_KINDS))
    keyed = F.transform(F.concat("base_spans", F.transform(more, lambda s: s.dropFields("before"))),
                        lambda s: F.struct(F.array_position(rank, s["kind"]).alias("rank"), s["start"].alias("start"), s.alias("span")))
    return found.select(*own, "base_spans", F.transform(F.array_sort(keyed), lambda k: k["span"]).alias("spans"))


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced once."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(so_far: Column, s: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        return F.when(s["start"] < so_far["at"], so_far).otherwise(
            F.struct(s["end"].alias("at"), F.concat(so_far["out"], gap, F.lit("["), s["kind"], F.lit("]")).alias("out")))

    done = F.aggregate(ordered, start, step)
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
