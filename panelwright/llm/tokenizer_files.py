"""Ready-made tokenizers, and the encoding of a batch of texts inside a task."""

import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from panelwright.errors import RequestError, require_known
from panelwright.llm.tokens import Tokens, slices

SPACE_MARK = "▁"

# In UTF-8, every white space character begins with one of these bytes.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_ENCODE_BATCH_SIZE = 1 << 17


class Encoder(NamedTuple):
    """``encode`` takes texts that begin with a space, and ``token_bytes`` has the bytes that each id stands for.

    ``splits_at_words`` says that no token reaches over the space before a word.
    """

    encode: Callable[[list[str]], Iterable[Sequence[int]]]
    token_bytes: pa.Array
    splits_at_words: bool

    def lossless_ids(self, pieces: pa.Array) -> pa.Array:
        """The ids of each of the binary ``pieces``, or null where their bytes do not give the piece back."""
        parts = []
        for part in slices(pieces, _ENCODE_BATCH_SIZE):
            ids = pa.array(
                self.encode(pieces[part].cast(pa.string()).to_pylist()),
                pa.list_(pa.int32()),
            )
            spelled = pc.binary_join(
                pa.ListArray.from_arrays(
                    ids.offsets, self.token_bytes.take(ids.values)
                ),
                b"",
            )
            parts.append(pc.if_else(pc.equal(spelled, pieces[part]), ids, None))
        return pa.concat_arrays(parts)


@dataclass(frozen=True)
class TokenizerFile:
    """A byte-level BPE (``.json``) or SentencePiece (``.model``) file. It travels with the job to the executors."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a file on the driver's machine. ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if folder is None else folder, name
        )
        require_known("kind of tokenizer file", [path.suffix], (".json", ".model"))
        if not path.is_file():
            raise RequestError(
                f"there is no tokenizer file {path}; name its folder, or set TOKENIZER_DIR"
            )
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> Encoder:
        """Special tokens are never added, and their names inside a text are plain text."""
        return (
            _load_byte_level_encoder(self.content)
            if self.suffix == ".json"
            else _load_sentencepiece_encoder(self.content)
        )


def pretokenize(texts: pa.Array, at_words: bool) -> tuple[Tokens, pa.Array]:
    """Put a space before each text and cut it before spaces that begin a word, so that a word is encoded only once.

    Gives each text's pieces as positions among the distinct ones, and those. A null or empty text has none.
    """
    filled = pc.binary_length(texts).fill_null(0).to_numpy() > 0
    spaced = pc.binary_join_element_wise(
        b" ", texts.cast(pa.binary()).filter(filled), b""
    )
    _, offsets, content = spaced.buffers()
    edges = (
        np.frombuffer(offsets, np.int32, len(spaced) + 1)
        if len(spaced)
        else np.zeros(1, np.int32)
    )
    data = np.frombuffer(content or b"", np.uint8, edges[-1])

    is_cut = np.zeros(len(data) + 1, bool)
    if at_words:
        is_cut[1:-2] = (
            (data[:-2] != ord(" "))
            & (data[1:-1] == ord(" "))
            & ~_IS_WHITESPACE_LEAD_BYTE[data[2:]]
        )
    is_cut[edges] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    )
    counts = np.zeros(len(texts), np.int64)
    counts[filled] = np.diff(np.searchsorted(cuts, edges))
    encoded = pieces.dictionary_encode()
    return Tokens(encoded.indices.to_numpy(), counts), encoded.dictionary


def _load_byte_level_encoder(content: bytes) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    if not isinstance(tokenizer.decoder, tokenizers.decoders.ByteLevel):
        raise RequestError(
            "only a byte-level .json tokenizer says which bytes its tokens stand for"
        )
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # Printable bytes stand for themselves, and the others take the letters from U+0100 on, in order.
    letters = sorted(map(ord, tokenizers.pre_tokenizers.ByteLevel.alphabet()))
    to_bytes = dict(
        zip(
            (letter for letter in letters if letter > 255),
            sorted(set(range(256)) - set(letters)),
        )
    )
    entries = (
        tokenizer.id_to_token(number) or ""
        for number in range(tokenizer.get_vocab_size())
    )
    is_plain = not tokenizer.normalizer and isinstance(
        tokenizer.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel
    )
    return Encoder(
        lambda texts: [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ],
        pa.array(
            [
                entry.translate(to_bytes).encode("latin-1", "replace")
                for entry in entries
            ],
            pa.binary(),
        ),
        is_plain and tokenizer.pre_tokenizer.use_regex,
    )


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(len(model))))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(number)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for number, piece in enumerate(pieces)
    ]
    adds_space = model.encode("a", out_type=str)[0].startswith(SPACE_MARK)
    return Encoder(
        lambda texts: model.encode(
            [text[adds_space:] for text in texts], num_threads=1
        ),
        pa.array(token_bytes, pa.binary()),
        not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces),
    )
