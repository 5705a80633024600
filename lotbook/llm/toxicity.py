"""Toxicity scoring based on clauses matched by the abuse grammar.

The grammar's function words are fixed. Insults are learned from labelled documents, as words and
stems, so the model adapts to languages and slang that a static word list would miss.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from math import prod

import ahocorasick
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lotbook.llm.batches import Columns, annotate_documents
from lotbook.llm.clause_grammar import Symbol, abuse_grammar
from lotbook.llm.corpus import sample_labelled_documents
from lotbook.operators.groups import aggregate_by
from lotbook.sources.scratch import materialize

# The grammar's closed word classes, in English, German, French and Spanish.
FUNCTION_WORDS = {
    Symbol.TARGET: "you your yourself him her them dich dir euch ihn tu toi vous te ti usted eres",
    Symbol.SELF: "am 'm myself bin suis soy",
    Symbol.INTENT: "will 'll shall should going gonna want deserve werde vais veux voy quiero",
    Symbol.HARM: "kill hurt shoot stab strangle murder töten umbringen tuer frapper matar golpear",
    Symbol.NEGATION: "not n't never no hardly nicht kein keine nie pas jamais nunca",
    Symbol.SAYING: "said says called wrote told claims shouted sagte nannte dit traité dijo llamó",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but aber mais pero",
}
# Common insults used as a prior, which the labelled data can override.
SEED_INSULTS = (
    "idiot",
    "imbecile",
    "moron",
    "jerk",
    "bastard",
    "trottel",
    "crétin",
    "idiota",
)

STEM_WILDCARD = "*"

_SYMBOL_BY_WORD = {
    word: symbol for symbol, words in FUNCTION_WORDS.items() for word in words.split()
}
_STEM_LENGTHS = (4, 5, 6, 7)
_SEED_STRENGTH, _SEED_DOCUMENTS = 0.8, 5
_HARM_STRENGTH = 0.9
# Subtracted from each term's toxic document count to allow for chance co-occurrence.
_DISCOUNT = 1.5
_MIN_STRENGTH = 0.35

_CLAUSE = re.compile(r'(?:[^.!?;\n"“„«]+|["“„«][^"“”„«»\n]*["“”»]?)+')
_TOKEN = re.compile(r"""[^\W_]+?(?=n't)|n't|'(?:ll|m)\b|[^\W_]+|["“”„«»,:]""")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of insults and their toxicity strengths. Terms ending in ``*`` are stems."""

    insults: dict[str, float]
    # Probability that a text is toxic when no clause matches.
    base_rate: float = 0.0

    @cached_property
    def _triggers(self) -> ahocorasick.Automaton:
        """Aho-Corasick prefilter for trigger terms; every grammar match contains at least one."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (*self.insults, *FUNCTION_WORDS[Symbol.HARM].split()):
            automaton.add_word(term.removesuffix(STEM_WILDCARD))
        automaton.make_automaton()
        return automaton

    def _classify(self, word: str) -> tuple[Symbol, float]:
        if word in _SYMBOL_BY_WORD:
            return _SYMBOL_BY_WORD[word], _HARM_STRENGTH
        strength = self.insults.get(word, 0.0)
        for length in _STEM_LENGTHS:
            if length <= len(word):
                strength = max(
                    strength, self.insults.get(word[:length] + STEM_WILDCARD, 0.0)
                )
        return Symbol.INSULT if strength else Symbol.WORD, strength

    def abusive_clauses(self, text: str) -> dict[str, float]:
        """Map each distinct lowercased clause that matches the grammar to its weight."""
        text = text.lower().replace("’", "'")
        grammar = abuse_grammar()
        clauses = _CLAUSE.findall(text) if any(self._triggers.iter(text)) else []
        weights = {
            clause: grammar.best_weight(map(self._classify, _TOKEN.findall(clause)))
            for clause in dict.fromkeys(map(str.strip, clauses))
            if any(self._triggers.iter(clause))
        }
        return {clause: weight for clause, weight in weights.items() if weight}

    def describe(self, texts: list[str]) -> Columns:
        """Return the score, matched clause count and highest-weighted clause for each text."""
        matches = [self.abusive_clauses(text) for text in texts]
        non_toxic_probs = (
            prod(1 - weight for weight in clauses.values()) for clauses in matches
        )
        return (
            [1 - (1 - self.base_rate) * prob for prob in non_toxic_probs],
            [len(clauses) for clauses in matches],
            [max(clauses, key=clauses.get, default=None) for clauses in matches],
        )


def _extract_terms(examples: DataFrame) -> DataFrame:
    """Explode each example into one row per distinct ``word`` and ``term`` (the word or a stem)."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    stems = (
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit(STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    )
    return (
        examples.select(
            F.xxhash64("text").alias("example"), "label", words.alias("words")
        )
        .select("example", "label", F.explode_outer("words").alias("word"))
        .filter(~F.col("word").isin("", *_SYMBOL_BY_WORD))
        .withColumn("term", F.explode(F.array("word", *stems)))
        .filter("term IS NOT NULL")
    )


def _prune_candidate_terms(ranked_candidates: list[list[Row]]) -> dict[str, float]:
    """Drop redundant candidate terms and return the rest with their strengths.

    A term is redundant if it only ever ranks second to the same term. This filters out benign
    words from a toxic text that has many near-duplicates.
    """
    top_terms, outranked_by = {}, defaultdict(set)
    for best, *runners_up in ranked_candidates:
        top_terms[best.term] = best.strength
        for runner_up in runners_up:
            outranked_by[runner_up].add(best.term)
    return top_terms | {
        term: strength
        for (strength, term), stronger in outranked_by.items()
        if len(stronger) > 1
    }


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 8000
) -> ToxicityModel:
    """Learn an insult lexicon from ``labels.toxic``, using up to about ``max_examples`` documents.

    A term's strength is the discounted fraction of documents containing it that are toxic. Each
    toxic document contributes its two strongest terms as candidates, which caps the learned terms
    at twice the sample size. Null ids and labels are ignored; without labels the model contains
    only the seed insults.
    """
    examples = materialize(
        sample_labelled_documents(documents, labels, "toxic", max_examples), "examples"
    )
    occurrences = _extract_terms(examples).select("example", "label", "term").distinct()
    term_stats = aggregate_by(
        occurrences, ["term"], toxic="sum(label)", uses="count(*)"
    ).withColumn("strength", (F.col("toxic") - _DISCOUNT) / (F.col("uses") + 1))
    is_strong = F.col("strength") >= _MIN_STRENGTH
    is_seed = F.col("term").isin(*SEED_INSULTS)
    term_stats = materialize(term_stats.filter(is_strong | is_seed), "terms")

    candidates = _extract_terms(examples.filter("label = 1")).join(
        term_stats.filter(is_strong), "term"
    )
    by_word = aggregate_by(
        candidates, ["example", "word"], best="max(struct(strength, term))"
    )
    top_two_expr = "slice(sort_array(collect_set(best), false), 1, 2)"
    by_example = aggregate_by(by_word, ["example"], terms=top_two_expr)
    ranked_candidates = [example.terms for example in by_example.collect()]

    insults = dict.fromkeys(SEED_INSULTS, _SEED_STRENGTH) | _prune_candidate_terms(
        ranked_candidates
    )
    for seed in term_stats.filter(is_seed).collect():
        pseudo_count = _SEED_STRENGTH * _SEED_DOCUMENTS
        insults[seed.term] = (seed.toxic + pseudo_count) / (seed.uses + _SEED_DOCUMENTS)
    toxic_count, clean_count = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    unmatched_count = toxic_count - len(ranked_candidates)
    # Halve the base rate so that a text with no matched clause is never classified as toxic.
    return ToxicityModel(
        insults, 0.5 * unmatched_count / (unmatched_count + clean_count + 1)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``n_clauses`` (matched clauses) and ``worst_clause`` for each full text.

    The score is the probability, from 0 to 1, that at least one matched clause is abusive.
    Duplicate clauses count once, and ties for the worst clause go to the first. Null, empty or
    unmatched texts get the model's base rate and a null worst clause. Scoring depends only on the
    text, so null ids and duplicate rows pass through. Existing columns are preserved unless their
    names collide with the added ones.
    """
    return annotate_documents(
        documents, model.describe, "score DOUBLE, n_clauses INT, worst_clause STRING"
    )
