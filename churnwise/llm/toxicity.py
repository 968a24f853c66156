"""Toxicity of documents by a weighted grammar of attacks in clauses.

Small transducers read each clause word by word. One finds insults and whether they are aimed
at somebody. One finds threats, which take several words: an intent ("will"), a harm ("hurt")
and a target ("you"), each of them harmless alone. Others notice negation and reported speech
such as "he said that". Composed, they name the pattern that a clause matches, and each
pattern has a weight. A document's score follows from its summed clause weights, relative to
its length.

The lexicon of insults holds words and word beginnings that labelled toxic documents use and
others don't. It, the weights of the patterns and the two parameters of the score are fitted
on a bounded sample of labelled documents; language, source and id play no part in a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import hashed_sample

SAMPLE_ROWS = 12_000
SAMPLE_WORDS = 4_000_000
KNOWN_WORDS = 500_000
MIN_DOCUMENTS = 4
MIN_PREFIX, MAX_PREFIX = 5, 9
MIN_LOG_ODDS = 3.0

CLAUSES = re.compile(r"[.!?;:,\n]+")
WORDS = re.compile(r"[^\W\d_]+")

# Function words of the grammar in English, German, French and Spanish.
TARGETS = set("you your yours u ur he she they him her them du dich dir dein ihr euch tu toi te vous vos tú ti usted ustedes".split())
NEGATIONS = set("not no never isn aren wasn don doesn didn won wouldn nicht kein keine nie pas jamais nunca jamás".split())
REPORTS = set("said says wrote called claimed quote quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
# Starting lexicon, with one weight for all; the labelled documents add words and weights.
INSULTS = set("""idiot idiots moron morons loser losers stupid dumb trash scum worthless pathetic disgusting clown imbecile
    dumm dummkopf abschaum versager connard imbécile débile abruti idiota estúpido imbécil basura""".split())
STARTING_WEIGHT = 3.0

# Parts of threats. A harm comes before its target ("hurt you"), a fate after it ("make you suffer", "dich töten").
INTENTS = set("""will ll gonna going shall want wanna werde werden wirst vais vas va allons veux voy vamos quiero""".split())
HARMS = set("""kill murder strangle hurt hit beat burn break shoot stab cut crush destroy bury choke smash punch drown""".split())
FATES = set("""suffer regret die bleed sorry töten umbringen schlagen verletzen sterben leiden bereuen tuer frapper blesser
    mourir souffrir regretter matar golpear herir morir sufrir""".split())
THREATENED = set("""you your u ur him her them their du dich dir dein deine euch tu te t toi ton ta vous votre ti tus os usted
    ustedes""".split())
THREAT_WEIGHT = 7.0
HARM_REACH = 3  # words from a harm to its target, as in "break both of your legs"
# What a word does to the state of a threat; a word that isn't listed for a state leaves it.
THREAT_STEPS = {
    ("", "target"): "target", ("", "intent"): "intent", ("target", "intent"): "target+intent",
    ("intent", "target"): "intent+target", ("intent", "harm"): "harm", ("target+intent", "harm"): "harm",
    ("intent+target", "harm"): "harm", ("target+intent", "target"): "intent+target", ("harm", "target"): "threat",
    ("target+intent", "fate"): "threat", ("intent+target", "fate"): "threat",
    ("intent", "force"): "force", ("target+intent", "force"): "force", ("force", "target"): "forced",
    ("forced", "fate"): "threat", ("forced", "price"): "threat",  # "make you pay"; "you will pay" is no threat
}
PARTS = {**dict.fromkeys(THREATENED, "target"), **dict.fromkeys(INTENTS, "intent"), **dict.fromkeys(HARMS, "harm"),
         **dict.fromkeys(FATES, "fate"), "make": "force", "pay": "price"}

# Weights of clause patterns (attack, negated, reported) before labelled documents change them.
PATTERNS = {(attack, negated, reported): weight * (0.5 if reported else 1.0) * (denied if negated else 1.0)
            for attack, weight, denied in (("insult", 0.5, 0.5), ("aimed insult", 1.5, 0.5), ("threat", 1.5, 0.0))
            for negated in (False, True) for reported in (False, True)}
PATTERN_DOCUMENTS = 20  # labelled documents that count as much as a starting weight


def _prefixes(word: str) -> list[str]:
    return [word[:n] + "*" for n in range(MIN_PREFIX, min(MAX_PREFIX, len(word) - 1) + 1)]


def find_threat(words: list[str]) -> int:
    """Run the threat transducer; the place of the word that completes a threat, or -1."""
    state, harm_at = "", 0
    for at, word in enumerate(words):
        if part := PARTS.get(word):
            if state == "harm" and at - harm_at > HARM_REACH:
                state = "intent"
            state = THREAT_STEPS.get((state, part), state)
            if state == "threat":
                return at
            if part == "harm":
                harm_at = at
    return -1


class Grammar:
    """The composed transducers with their learned weights."""

    def __init__(self, insults: dict[str, float], patterns: dict[tuple, float] = PATTERNS, slope: float = 1.0,
                 shift: float = 0.0):
        self.insults, self.patterns, self.slope, self.shift = insults, patterns, slope, shift
        self.known: set[str] = set()  # words looked up before
        self.found: dict[str, float] = {}  # those among them that insult

    def insult(self, word: str) -> float:
        """Weight of a word as an insult; 0 for any other."""
        if word in self.insults:
            return self.insults[word]
        return max((self.insults.get(p, 0.0) for p in _prefixes(word)), default=0.0)

    def clause(self, words: list[str], matched: dict[tuple, float]) -> None:
        """Run the clause through the transducers and add to ``matched`` what each pattern weighs."""
        insults = [i for i, word in enumerate(words) if word in self.found]
        threat = find_threat(words)
        if not insults and threat < 0:
            return
        negated = next((i for i, word in enumerate(words) if word in NEGATIONS), len(words))
        reported = next((i for i, word in enumerate(words) if word in REPORTS), len(words))
        kind = "insult" if TARGETS.isdisjoint(words) else "aimed insult"
        attacks = [(kind, i, self.found[words[i]]) for i in insults]
        for attack, at, weight in attacks + [("threat", threat, THREAT_WEIGHT)] * (threat >= 0):
            pattern = attack, negated < at, reported < at
            matched[pattern] = matched.get(pattern, 0.0) + weight

    def matches(self, text: str) -> dict[tuple, float]:
        """What the text's clauses weigh by pattern, against what a text of this length shows by chance."""
        clauses = [WORDS.findall(c) for c in CLAUSES.split(text.lower())]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = set().union(*clauses) - self.known
        self.found.update((w, value) for w in new if (value := self.insult(w)))
        self.known |= new
        matched: dict[tuple, float] = {}
        for words in clauses:
            self.clause(words, matched)
        scale = math.sqrt(sum(map(len, clauses)) + 50)
        return {pattern: weight / scale for pattern, weight in matched.items()}

    def evidence(self, matched: dict[tuple, float]) -> float:
        return sum(self.patterns[pattern] * weight for pattern, weight in matched.items())

    def score(self, text: str) -> float:
        evidence = self.evidence(self.matches(text))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.shift))))


def _pattern_weights(matched: list[dict[tuple, float]], toxic: list[int]) -> dict[tuple, float]:
    """Starting weights, moved towards how surely each pattern tells toxic documents from others."""
    counts = Counter((pattern, label) for found, label in zip(matched, toxic) for pattern in found)
    weights = {}
    for pattern, start in PATTERNS.items():
        inside, outside = counts[pattern, 1] / toxic.count(1), counts[pattern, 0] / toxic.count(0)
        n, sure = counts[pattern, 1] + counts[pattern, 0], max(0.0, inside - outside) / ((inside + outside) or 1)
        weights[pattern] = (PATTERN_DOCUMENTS * start + n * 1.5 * sure) / (PATTERN_DOCUMENTS + n)
    return weights


def _lexicon(texts: list[str], toxic: list[int]) -> dict[str, float]:
    """Words and word beginnings by their log-odds of standing in a toxic document."""
    def features(text: str) -> set[str]:
        words = set(WORDS.findall(text.lower()))
        return words.union(*map(_prefixes, words))

    inside, outside = Counter(), Counter()
    for text, label in zip(texts, toxic):
        if label:
            inside.update(features(text))
    inside = {w: n for w, n in inside.items() if n >= MIN_DOCUMENTS}
    for text, label in zip(texts, toxic):
        if not label:
            outside.update(inside.keys() & features(text))
    totals = toxic.count(0) + 1, toxic.count(1) + 1
    odds = {w: math.log((n + 0.5) / totals[1]) - math.log((outside[w] + 0.5) / totals[0]) for w, n in inside.items()}
    return {**dict.fromkeys(INSULTS, STARTING_WEIGHT),
            **{w: v for w, v in odds.items() if v >= MIN_LOG_ODDS and w not in PARTS}}


def fit_grammar(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS, sample_words: int = SAMPLE_WORDS) -> Grammar:
    """Learn the lexicon, the weights of clause patterns, and the score's slope and shift.

    Uses at most ``sample_rows`` labels, those whose ids have the smallest hashes, and of their
    documents each that still fits into ``sample_words`` words in all. Only the chosen ids
    travel to the documents. One half gives a lexicon to the other half's scores
    and the reverse, so that the rest isn't fitted to words that the lexicon was made from.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = F.broadcast(hashed_sample(known.dropna(), sample_rows, "id", "label"))
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(chosen, "id")
            .orderBy(F.xxhash64("id"), "id", "text"))
    texts, toxic, size = [], [], 0
    for row in rows.toLocalIterator():
        words = len(row["text"]) // 6
        if size + words > sample_words:
            continue  # a shorter text may still fit
        size += words
        texts.append(row["text"])
        toxic.append(row["label"])
    if not 0 < sum(toxic) < len(toxic):
        return Grammar(_lexicon([], []), slope=5.0, shift=-3.0)
    matched: list[dict[tuple, float]] = [{}] * len(texts)
    for half in (0, 1):
        grammar = Grammar(_lexicon(texts[1 - half::2], toxic[1 - half::2]))
        matched[half::2] = [grammar.matches(t) for t in texts[half::2]]
    grammar = Grammar(_lexicon(texts, toxic), _pattern_weights(matched, toxic))
    grammar.slope, grammar.shift = _logistic(np.array([grammar.evidence(m) for m in matched]), np.array(toxic, float))
    return grammar


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton steps with a slight penalty."""
    scale = x.std() or 1.0
    design, beta = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * beta), -5, 5)
    return float(beta[0] / scale), float(beta[1])


def score_toxicity(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: ``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without any attack.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            scores = np.array([grammar.score(t.as_py() or "") for t in batch["text"]], float)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["id", "score", "predicted"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
