"""Byte-level BPE vocabularies, and the cutting of texts into stretches that are tokenized once."""

import base64
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfpulse.llm.batches import Ragged, lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Slices for tokenizing are large, since a stretch is looked up once per slice.
TOKENIZING_SLICE_SIZE = 2**21
SEGMENT_CACHE_SIZE = 690_000
MAX_CACHED_SEGMENT_LENGTH = 32
SEGMENTS_PER_LINE = 256
_PUNCTUATION = b'.,;:!?")#$%&*'


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def bytes_to_unicode() -> dict[int, str]:
    """The character that stands for each byte in a vocabulary: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(visible))
    return {byte: chr(byte) for byte in visible} | {
        byte: chr(0x100 + n) for n, byte in enumerate(others)
    }


def read_definition(path: str) -> str:
    """The JSON definition of the byte-level BPE tokenizer in a ``.json`` or ``.tiktoken`` file.

    Raises ``ValueError`` for a tokenizer that alters its input or whose tokens can reach across the
    end of a word, since texts could then not be tokenized stretch by stretch.
    """
    if path.endswith(".tiktoken"):
        return _definition_from_ranks(Path(path).read_bytes())
    definition = json.loads(Path(path).read_bytes())
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    is_plain = (
        (model.get("type"), splitter.get("type")) == ("BPE", "ByteLevel")
        and splitter.get("use_regex", True)
        and not (definition["normalizer"] or splitter["add_prefix_space"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(_is_segment_safe(token) for token in definition["added_tokens"])
    )
    if not is_plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return json.dumps(definition | {"truncation": None, "padding": None})


def _is_segment_safe(token: dict) -> bool:
    looks_around = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (
        looks_around or set(token["content"].encode()) & set(b" \n" + _PUNCTUATION)
    )


def _definition_from_ranks(lines: bytes) -> str:
    """Ranks allow any two neighbours to merge that together are a token, the lowest rank first."""
    characters = bytes_to_unicode()
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(characters): int(rank)
        for token, rank in map(bytes.split, lines.splitlines())
    }
    merges = [
        (token[:cut], token[cut:])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


def token_bytes(definition: str) -> pa.Array:
    """The bytes of every id, by the reversed byte table, and U+FFFD as a last entry for unknown ids."""
    parsed = json.loads(definition)
    byte_of = {ord(character): byte for byte, character in bytes_to_unicode().items()}
    tokens = {
        n: token.translate(byte_of).encode("latin-1")
        for token, n in parsed["model"]["vocab"].items()
    }
    tokens |= {
        token["id"]: token["content"].encode() for token in parsed["added_tokens"]
    }
    unknown = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(
        [tokens.get(n, unknown) for n in range(max(tokens) + 2)], pa.large_binary()
    )


@cache
def _build_segmentation_rules() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte, and whether a stretch ends before a byte of a kind, given the two before it."""
    blank, mark = 1, 2
    kinds = np.zeros(256, np.uint8)
    kinds[list(b" \n")], kinds[list(_PUNCTUATION)] = blank, mark
    is_end = np.zeros((3, 256, 256), bool)
    is_end[blank] = True
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        *before, last = character.encode()
        ending = (before[-1] if before else slice(None), last)
        if character.isspace():
            is_end[blank][ending] = False
        elif character.isalpha() and len(before) < 2:
            is_end[mark][ending] = True
    return kinds, is_end


def split_segments(texts: pa.Array) -> tuple[list[str], Ragged]:
    """The different stretches of the texts, and each text as indices into them.

    A stretch ends where a blank or line feed follows something that is not white space, and where a
    punctuation mark follows a letter. No match of the byte-level split pattern reaches or looks across
    such a place, so a text's tokens are those of its stretches, most of which have been seen before.
    """
    data, offsets = Ragged.from_bytes(texts)
    kinds, is_end = _build_segmentation_rules()
    places = np.flatnonzero((kinds > 0).take(data[2:])) + 2
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[places] = is_end[kinds[data[places]], data[places - 2], data[places - 1]]
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    encoded = Ragged(data, cuts).to_binary().dictionary_encode()
    stretches = (
        encoded.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    )
    return stretches, Ragged(encoded.indices.to_numpy(), np.searchsorted(cuts, offsets))


class SegmentCache:
    """Results for short stretches that were met before.

    When it is full it forgets its newer half: the stretches that came first tend to be the common ones.
    """

    def __init__(self, capacity: int = SEGMENT_CACHE_SIZE):
        self._capacity = capacity
        self._known: dict = {}

    def results(
        self, stretches: list[str], compute: Callable[[list[str]], Iterable]
    ) -> list:
        """A result per stretch. ``compute`` is asked for those that are not remembered."""
        results = list(map(self._known.get, stretches))
        places = [place for place, result in enumerate(results) if result is None]
        if len(self._known) + len(places) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        new = [stretches[place] for place in places]
        for place, stretch, result in zip(places, new, compute(new), strict=True):
            results[place] = result
            if len(stretch) <= MAX_CACHED_SEGMENT_LENGTH:
                self._known[stretch] = result
        return results


class Encoder:
    """Token ids from the tokenizers library. The file is read here and travels with this object."""

    def __init__(self, path: str):
        self._definition = read_definition(path)
        self._memory = SegmentCache()
        self.token_bytes = token_bytes(self._definition)
        self.token_lengths = pc.binary_length(self.token_bytes).to_numpy()

    @cached_property
    def _library(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def ids(self, texts: pa.Array) -> Ragged:
        """Each text's ids, without begin or end tokens."""
        stretches, indices = split_segments(texts)
        packed = pa.array(
            self._memory.results(stretches, self._encode), pa.large_binary()
        )
        data, offsets = Ragged.from_bytes(packed.take(indices.values))
        return Ragged(data.view(np.int32), offsets[indices.offsets] // 4)

    def _encode(self, stretches: list[str]) -> Iterable[bytes]:
        """The ids of each stretch, as bytes. The tokens' lengths tell where a stretch's ids end."""
        encodings = (
            self._library.encode_batch_fast([line], add_special_tokens=False)[0]
            for line in _join_segments(stretches)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        edges = Ragged.from_bytes(pa.array(stretches, pa.large_string())).offsets
        offsets = np.searchsorted(lengths_to_offsets(self.token_lengths[ids]), edges)
        return Ragged(ids, offsets).to_binary().to_numpy(zero_copy_only=False)


def _join_segments(stretches: list[str]) -> Iterator[str]:
    """The stretches, joined wherever they would be cut apart again. The library is slow on tiny inputs."""
    line: list[str] = []
    for stretch in stretches:
        if line and (
            stretch[0] not in " \n"
            or line[-1][-1].isspace()
            or len(line) == SEGMENTS_PER_LINE
        ):
            yield "".join(line)
            line = []
        line.append(stretch)
    yield "".join(line)
