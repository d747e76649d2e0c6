"""Token ids of many texts at once, by the files of public tokenizers.

Two kinds of files are read: ``.json`` (the tokenizers library) and ``.model``
(sentencepiece). A byte-level ``.json`` file whose merges are in the order of
their ids gives the same ids through tiktoken, several times as fast, so whole
texts go there.

For piece models a text is cut at spaces that no token crosses. The distinct
pieces of a slice of texts go through the model in one batch, and the ids of
each text are put together from those of its pieces.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces whose ids a worker process remembers.
REMEMBERED = 400_000


class Ranked:
    """Byte-level BPE by tiktoken. Special strings in a text are special tokens."""

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, rules: dict):
        import tiktoken

        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        others = (b for b in range(256) if b not in set(printed))
        byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {x["content"]: x["id"] for x in rules["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, x)): i for x, i in rules["model"]["vocab"].items() if x not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens=special)

    @staticmethod
    def fits(rules: dict) -> bool:
        """Whether the rules of a ``.json`` file are those of plain byte-level BPE."""
        before, model = rules.get("pre_tokenizer") or {}, rules["model"]
        plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        odd = rules.get("normalizer") or any(model.get(x) for x in ("dropout", "unk_token", "continuing_subword_prefix",
                                                                     "end_of_word_suffix", "ignore_merges"))
        trimmed = any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in rules["added_tokens"])
        if not plain or odd or trimmed or model["type"] != "BPE":
            return False
        pairs = (x.split(" ") if isinstance(x, str) else x for x in model["merges"])
        merged = [model["vocab"]["".join(x)] for x in pairs]
        return merged == sorted(merged)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(x, allowed_special="all") for x in texts]


class WholeTexts:
    """Any other tokenizer of the tokenizers library: texts are not cut."""

    unsafe = ""
    cut = line = re.compile(r"(?!)")

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class Pieces:
    """A sentencepiece model. It writes a space as U+2581, puts one before
    every text, and has no piece with that sign after another character."""

    unsafe = "(^|[ ▁]) | $"
    cut = re.compile("(?<=[^ ▁]) (?!$)")
    line = WholeTexts.line

    def __init__(self, model):
        self.model = model
        if any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.get_piece_size())):
            self.unsafe, self.cut = "", WholeTexts.cut

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@cache
def load(path: str) -> tuple[Ranked | WholeTexts | Pieces, dict[str, bytes]]:
    """The encoder of a tokenizer file and the pieces it remembers; one for
    each worker process."""
    if path.endswith(".model"):
        import sentencepiece

        return Pieces(sentencepiece.SentencePieceProcessor(model_file=path)), {}
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rules = json.loads(tokenizer.to_str())
    return Ranked(rules) if Ranked.fits(rules) else WholeTexts(tokenizer), {}


def coded_pieces(path: str, texts: pa.Array, end: int | None) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Each text as codes into a table of encoded pieces, and where each text
    starts in the codes."""
    encoder, known = load(path)
    texts = pc.fill_null(texts, "")
    lists = pc.split_pattern(texts, " ")
    odd = np.flatnonzero(pc.match_substring_regex(texts, encoder.unsafe).to_numpy(zero_copy_only=False))
    if len(odd):
        pieces = [encoder.cut.split(x) for x in texts.take(pa.array(odd)).to_pylist()]
        order = np.arange(len(texts))
        order[odd] = len(texts) + np.arange(len(odd))
        lists = pa.concat_arrays([lists, pa.array(pieces, lists.type)]).take(pa.array(order))
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    stops = np.cumsum(sizes)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    vocab = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    if len(known) > REMEMBERED:  # go on with those that were just used
        used = {x: known[x] for x in vocab if x in known}
        known.clear()
        known.update(used)
    if new := [x for x in vocab if x not in known]:
        lines = {x: encoder.line.split(x) for x in new if "\n" in x}
        new = list({x for x in new if x not in lines} | {y for x in lines.values() for y in x if y not in known})
        known.update(zip(new, (array("I", x).tobytes() for x in encoder.ids(new))))
        known.update({x: b"".join([known[y] for y in parts]) for x, parts in lines.items()})
    table = [known[x] for x in vocab]
    if end is not None:
        codes = np.insert(codes, stops, len(table))
        table.append(array("I", [end]).tobytes())
        stops = stops + np.arange(1, len(stops) + 1)
    return codes, table, np.concatenate([[0], stops])


def lengths(table: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, table), np.int64, len(table)) // 4


def encode(path: str, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text starts in them.

    The starts have one entry more than there are texts. ``end`` is an id that
    follows every text. A null text is empty.
    """
    encoder, _ = load(path)
    if isinstance(encoder, Ranked):
        found = encoder.ids(pc.fill_null(texts, "").to_pylist())
        last = np.array([] if end is None else [end], np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) + len(last)
        ids = np.concatenate([last[:0], *(x for text in found for x in (text, last))])
        return ids, np.concatenate([[0], np.cumsum(sizes)])
    codes, table, starts = coded_pieces(path, texts, end)
    length = lengths(table)
    begin = np.cumsum(length) - length
    each = length[codes]
    total = np.concatenate([[0], np.cumsum(each)])
    at = np.arange(total[-1]) + np.repeat(begin[codes] - total[:-1], each)
    return np.frombuffer(b"".join(table), np.uint32)[at], total[starts]


def count(path: str, texts: pa.Array) -> np.ndarray:
    """The number of ids of each text."""
    if isinstance(load(path)[0], Ranked):
        return np.diff(encode(path, texts)[1])
    codes, table, starts = coded_pieces(path, texts, None)
    return np.diff(np.concatenate([[0], np.cumsum(lengths(table)[codes])])[starts])
