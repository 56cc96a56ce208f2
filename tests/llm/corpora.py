"""Synthetic test corpora and pure-Python reference implementations of the text operators."""

import itertools
import random
from collections import Counter, defaultdict

from tests.helpers import get_executed_plan, table

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Synthetic edge cases for tokenization, hashing and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "it's  they'll\r\n\r\n  DON'T \x1c\x85 1234 <|endoftext|> <|ENDOFTEXT|>",
    "東京\N{IDEOGRAPHIC SPACE}𠮷野家 e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a ΟΔΟΣ İ",
    "no\N{NO-BREAK SPACE} break\N{NO-BREAK SPACE}\N{NO-BREAK SPACE}\nspace \x00 😀😀 \N{EM DASH}",
    "e.g., wait...'s it,\N{COMBINING ACUTE ACCENT} 3.5 www.a.test/x,y.<|endoftext|>",
    "a" * 5000,
    " " * 700 + "end",
]


def generate_words(seed, count):
    """Generate `count` random words. Texts from different seeds share no shingles."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnoé"
    return ["".join(rng.choices(letters, k=rng.randint(2, 19))) for _ in range(count)]


def replace_random_words(words, seed, count):
    """Return a copy of `words` with `count` randomly chosen words replaced."""
    indices = random.Random(seed).sample(range(len(words)), count)
    replacements = dict(zip(indices, generate_words(f"edit {seed}", count)))
    return [replacements.get(index, word) for index, word in enumerate(words)]


def documents(spark, texts):
    """Create a DataFrame from texts or word lists, using each item's index as its `doc_id`."""
    joined = (" ".join(text) if isinstance(text, list) else text for text in texts)
    return table(spark, DOCUMENT_SCHEMA, enumerate(joined))


def shingles(text, counted=False):
    words = (text or "").lower().split()
    ngrams = [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
    return Counter(ngrams if counted else set(ngrams))


def jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def find_group_representatives(bags, threshold=0.8):
    """Return the lowest index in each shingle bag's connected component of the similarity graph.

    Compares every pair of bags that share at least one shingle.
    """
    groups, inverted_index = list(range(len(bags))), defaultdict(list)
    for bag_id, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(bag_id)
    for a, b in {
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    }:
        if groups[a] != groups[b] and jaccard(bags[a], bags[b]) >= threshold:
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return groups


def plan_uses_python(df):
    return any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
