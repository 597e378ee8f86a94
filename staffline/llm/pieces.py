"""Encodes text with a merge-type SentencePiece model, exactly as applying its merges would.

Merging from single characters finds one token sequence; it is also the only
sequence of reachable pieces in which every two neighbours, merged again from
their characters, come out as the same two pieces. The encoder searches for it
from the left: it takes the longest piece that an Aho-Corasick automaton finds
at a position, checks it against the piece before it, falls back to shorter
pieces, and remembers in a bitfield the positions from which no sequence works.

No piece of the model joins a character to a following space, so texts fall into
parts (spaces and the word behind them) that are encoded on their own and
remembered while a worker lives.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline.llm.memory import Remembered

SPACE = "▁"

# Rows whose ids are handed on together.
ROWS_AT_ONCE = 1000


class PieceEncoder:
    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        special = lambda i: lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i)
        self.ids = {lib.id_to_piece(i): i for i in range(lib.vocab_size()) if not special(i)}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.inner_pairs = {piece[k : k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        if any(a != SPACE and b == SPACE for a, b in self.inner_pairs):
            raise ValueError("the model has pieces that reach over the start of a word")
        # Characters that no longer piece holds are parts of their own.
        alone = "\n" if not any("\n" in pair for pair in self.inner_pairs) else ""
        self.part = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + f"|{alone}" * bool(alone))
        self.automaton = ahocorasick.Automaton()
        reachable = {piece for piece in self.ids if self.merged(piece) == [piece]}
        for piece in reachable:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        starts = lambda piece: (piece[:k] for k in range(len(piece) - 1, 0, -1))
        self.shorter = {piece: next((x for x in starts(piece) if x in reachable), None) for piece in reachable}
        self.fits = Remembered(self.compatible, most=200_000)
        self.known_parts = Remembered(lambda part: np.array(self.encode_part(part), "<u4").tobytes(), most=100_000)
        self.known_words = Remembered(self.encode_word, most=400_000)

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours are merged until none can be."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def compatible(self, pair: tuple[str, str]) -> bool:
        """Whether two pieces stay as they are when merged again from their characters."""
        left, right = pair
        return left[-1] + right[0] not in self.inner_pairs or self.merged(left + right) == [left, right]

    def search(self, text: str) -> list[str]:
        """The one sequence of reachable, pairwise compatible pieces that spells ``text``."""
        longest = {end - before: piece for end, (before, piece) in self.automaton.iter(text)}
        fits, shorter = self.fits, self.shorter
        path: list[str] = []
        failed, at, piece = 0, 0, longest.get(0) or text[0]
        while True:
            end = at + len(piece)
            if not failed >> end & 1 and (not path or fits[path[-1], piece]):
                path.append(piece)
                if end == len(text):
                    return path
                at, piece = end, longest.get(end) or text[end]
                continue
            piece = shorter.get(piece)
            while piece is None:
                failed |= 1 << at
                at -= len(path[-1])
                piece = shorter.get(path.pop())

    def encode_part(self, text: str) -> list[int]:
        """Ids of a part; an end that no piece joins to the rest is looked up on its own."""
        if 1 < len(text) < 64 and text[-2:] not in self.inner_pairs:
            return self.encode_part(text[:-1]) + self.encode_part(text[-1])
        return self.to_ids(self.search(text))

    def encode_word(self, word: str) -> bytes:
        """Ids of a word behind one space, or behind the line break that it begins with."""
        parts = self.part.findall(word if word[0] == "\n" else SPACE + word)
        return np.array([i for part in parts for i in self.encode_part(part)], "<u4").tobytes()

    def to_ids(self, pieces: list[str]) -> list[int]:
        out = []
        for piece in pieces:
            found = self.ids.get(piece)
            out += [found] if found is not None else [self.byte_ids[b] for b in piece.encode()]
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids between the begin and end ids, as the library gives them without sampling."""
        body = b""
        if text:
            text = text.replace("\n", " \n")
            if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
                parts = self.part.findall(SPACE + text.replace(" \n", "\n").replace(" ", SPACE))
                body = b"".join(map(self.known_parts.__getitem__, parts))
            else:
                body = b"".join(map(self.known_words.__getitem__, text.split(" ")))
        ends = np.array([self.library.bos_id(), self.library.eos_id()], "<u4").tobytes()
        return np.frombuffer(ends[:4] + body + ends[4:], "<u4")


_encoders: dict[str, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder for a model, built on first use."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_pieces(text: Column | str, model_file: str, keep_ids: bool = True) -> Column:
    """A struct for each text: ``ids`` (null unless asked for), their number and digest, and the decoded text's digest.

    A null text counts as empty: its ids are the begin and end ids. The model is
    read once, here, and sent to the workers.
    """
    model = Path(model_file).read_bytes()
    schema = "ids ARRAY<INT>, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"

    @F.arrow_udf(schema)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = encoder(model)
        for texts in (batch.slice(first, ROWS_AT_ONCE) for batch in batches for first in range(0, max(len(batch), 1), ROWS_AT_ONCE)):
            ids, counts, id_digests, text_digests = [], [], [], []
            for k in range(len(texts)):
                found = pieces.encode(texts[k].as_py() or "")
                counts.append(len(found))
                id_digests.append(hashlib.sha256(found).hexdigest())
                text_digests.append(hashlib.sha256(pieces.library.decode(found.tolist()).encode()).hexdigest())
                ids.append(found.view("<i4") if keep_ids else None)
            arrays = [pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.StructArray.from_arrays(arrays, ["ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.asNondeterministic()(text)
