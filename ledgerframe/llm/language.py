"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of a sample of
labelled text.  A new text is cut greedily into the longest phrases that
occur in the sample; text in the same language needs the fewest phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

UNDETERMINED = "und"
#: The labelled sample: texts per language, and characters kept of them, an equal share of each.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 40_000
#: The commonest letters are one symbol each. Any other letter is written as its number in
#: symbols for digits, so the tables stay small however many letters a script has.
COMMON_LETTERS = 62
DIGITS = 32
#: Longest stretch that is parsed in one go; longer texts are parsed in stretches of it and summed up.
STRETCH = 512
_BLOCK_CHARS = 1_000_000
_KEYS = 1 << 40
_OTHER, _SPACE = 0, 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, its lower-case letter's code point, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transitions of the smallest automaton that reads every substring; -1 where none does."""
    following: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for symbol in symbols:
        state = len(following)
        following.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if longest[target] == longest[at] + 1:
                link[state] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
        last = state
    table = np.full((len(following), alphabet), -1, dtype=np.int32)
    for state, steps in enumerate(following):
        for symbol, target in steps.items():
            table[state, symbol] = target
    return table


def parsing_table(automaton: np.ndarray) -> np.ndarray:
    """Steps of the greedy parse as ``2 * next state + 1 if a new phrase began``.

    Where no longer match exists the phrase ends and the next begins with the
    symbol at hand; a symbol that the sample lacks is a phrase of its own.
    """
    restart = np.maximum(automaton[0], 0) * 2 + 1
    steps = np.where(automaton >= 0, automaton * 2, restart)
    steps[0] = restart
    return np.ascontiguousarray(steps.astype(np.int32).ravel())


class LanguageModel:
    """Parsing tables of all learned languages."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        joined = {lang: np.concatenate([_code_points(t[:max(1, SAMPLE_CHARS // len(texts))] + " ") for t in texts])
                  for lang, texts in samples.items()}
        seen = np.concatenate([*(_letters()[codes] for codes in joined.values()), np.zeros(0, np.uint32)])
        letters, counts = np.unique(seen[seen > 0], return_counts=True)
        self.letters = letters[np.lexsort((letters, -counts))]
        self.first_digit = 2 + min(len(self.letters), COMMON_LETTERS)
        rare = len(self.letters) - COMMON_LETTERS
        self.alphabet = self.first_digit + DIGITS * (rare > 0)
        self.width = next(w for w in range(1, 6) if DIGITS ** w >= rare)
        numbers = self.numbers()
        self.tables = {}
        for lang in self.languages:
            self.tables[lang] = parsing_table(suffix_automaton(self.symbols(joined[lang], numbers).tolist(), self.alphabet))

    def numbers(self) -> np.ndarray:
        """For every code point the number of its letter from 2, 0 for letters of no sample, or 1 for all else."""
        lower = _letters()
        ranks = np.zeros(0x110000, dtype=np.int32)
        ranks[self.letters] = np.arange(2, len(self.letters) + 2)
        return np.where(lower > 0, ranks[lower], _SPACE).astype(np.int32)

    def symbols(self, codes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The symbols of a text's code points; runs of spaces are one."""
        found = _single_spaces(numbers[codes])
        rare = found >= self.first_digit
        if rare.any():
            sizes = np.where(rare, self.width, 1)
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            found = np.repeat(found, sizes)
            digits = (found - self.first_digit) // DIGITS ** place % DIGITS + self.first_digit
            found = np.where(found >= self.first_digit, digits, found)
        return found.astype(np.uint8)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)


def _single_spaces(symbols: np.ndarray) -> np.ndarray:
    """Runs of spaces become one."""
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != _SPACE) | (symbols[:-1] != _SPACE)
    return symbols[keep]


def phrase_counts(stretches: np.ndarray, lengths: np.ndarray, table: np.ndarray, alphabet: int) -> np.ndarray:
    """Phrases in each column of ``stretches``, longest first, all read in step."""
    state = np.zeros(len(lengths), dtype=np.int64)
    count = np.zeros(len(lengths), dtype=np.int64)
    active = np.searchsorted(-lengths, -np.arange(1, len(stretches) + 1), side="right")
    for row, n in zip(stretches, active):
        step = table[state[:n] * alphabet + row[:n]]
        count[:n] += step & 1
        state[:n] = step >> 1
    return count


def _parse(texts: list[np.ndarray], model: LanguageModel, tables: list[np.ndarray]) -> np.ndarray:
    """Phrases of each text (rows) against each language (columns)."""
    pieces = [(i, t[at:at + STRETCH]) for i, t in enumerate(texts) for at in range(0, len(t), STRETCH)]
    pieces.sort(key=lambda p: -len(p[1]))
    totals = np.zeros((len(texts), len(tables)), dtype=np.int64)
    if pieces:
        owners = np.array([i for i, _ in pieces])
        lengths = np.array([len(p) for _, p in pieces])
        grid = np.zeros((len(pieces), lengths[0]), dtype=np.uint8)
        for k, (_, p) in enumerate(pieces):
            grid[k, :len(p)] = p
        grid = np.ascontiguousarray(grid.T)
        for k, table in enumerate(tables):
            np.add.at(totals[:, k], owners, phrase_counts(grid, lengths, table, model.alphabet))
    return totals


def learn(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> LanguageModel:
    """Fit on a bounded sample: for each language the ``SAMPLE_TEXTS`` texts with the smallest id hashes.

    Rows with a null id, text or language are not used.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    key = F.pmod(F.xxhash64(id_col), F.lit(_KEYS))
    # Only about three times the sample is ranked, whatever a language's share of the rows.
    sizes = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 3 * SAMPLE_TEXTS * _KEYS // n)])
    few = usable.where(key <= limits[F.col(lang_col)]) if sizes else usable
    rank = F.row_number().over(Window.partitionBy(lang_col).orderBy(key, id_col))
    chosen = few.select(lang_col, id_col).withColumn("_rank", rank).where(F.col("_rank") <= SAMPLE_TEXTS)
    ids = sorted({r[0] for r in chosen.select(id_col).collect()})
    rows = usable.where(F.col(id_col).isin(ids)).select(
        F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.substring(text_col, 1, SAMPLE_CHARS // 20).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sorted(rows.collect(), key=lambda r: (r.lang, r.id, r.text)):
        samples.setdefault(row.lang, []).append(row.text)
    return LanguageModel(samples)


def identify(docs: DataFrame, text_col: str, model: LanguageModel, lang_as: str = "lang_pred",
             score_as: str = "score") -> DataFrame:
    """``docs`` with the predicted language and a score from 0 to 1.

    The score is the share of phrases that the best language saves against
    the next best; it is 1 if only one language was learned.  Texts that are null or have no letter,
    and all texts if nothing was learned, are ``und`` with score 0.
    """
    context = SparkContext.getOrCreate()
    shared = context.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        numbers, tables = known.numbers(), [known.tables[lang] for lang in known.languages]
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text_col))
            langs, scores, texts, size = [], [], [], 0

            def flush() -> None:
                counts = _parse(texts, known, tables)
                for text, row in zip(texts, counts):
                    if not tables or not (text != _SPACE).any():
                        langs.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    best = int(row.argmin())
                    others = np.delete(row, best)
                    langs.append(known.languages[best])
                    scores.append(float(1 - row[best] / others.min()) if len(others) else 1.0)

            for value in column:
                text = value.as_py()
                texts.append(known.symbols(_code_points(text or ""), numbers))
                size += len(texts[-1])
                if size > _BLOCK_CHARS:
                    flush()
                    texts, size = [], 0
            flush()
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n not in (lang_as, score_as)]
            yield pa.RecordBatch.from_arrays(
                [c for _, c in kept] + [pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [n for n, _ in kept] + [lang_as, score_as])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in (lang_as, score_as))
    return docs.mapInArrow(run, f"{kept}, {lang_as} string, {score_as} double")


def held_out(id_col: str):
    """True for the quarter of rows that is never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def run_language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the rows that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn(docs.where(~held_out("doc_id")), "doc_id", "text", "lang")
    return identify(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), "text", model).drop("text")
