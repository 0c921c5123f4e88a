"""A byte-level BPE vocabulary file, loaded once per Python process.

The file is the JSON of the ``tokenizers`` library.  It is read by path, so it
must lie where every executor can open it.
"""

from __future__ import annotations

import functools
import json
import os
from typing import NamedTuple

import tiktoken


def _byte_alphabet() -> dict[str, int]:
    """Printable character -> byte, as byte-level vocabularies write raw bytes.

    Bytes that are printable Latin-1 characters stand for themselves; the
    others take the code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {chr(b if b in printable else next(spare)): b for b in range(256)}


class Vocabulary:
    """Token bytes, special strings and the two encoders of one vocabulary file."""

    def __init__(self, path: str):
        # Spark runs one task per core, so the library must not start threads of its own
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet = _byte_alphabet()
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {
            i: bytes(alphabet[c] for c in s) for s, i in spec["model"]["vocab"].items() if s not in self.specials
        }
        self.token_bytes = [b""] * (max([*self.tokens, *self.specials.values()]) + 1)
        for i, raw in self.tokens.items():
            self.token_bytes[i] = raw
        for s, i in self.specials.items():
            self.token_bytes[i] = s.encode()

    @functools.cached_property
    def whole_tokens(self) -> frozenset[str]:
        """The vocabulary strings proven to encode, alone, as exactly their own token.

        The proof is by trial: each string goes through the library once.
        Tokens that are not whole characters can't be a text of their own.
        """
        texts = {}
        for i, raw in self.tokens.items():
            try:
                texts[raw.decode()] = i
            except UnicodeDecodeError:
                continue
        names = list(texts)
        encoded = self.library.encode_batch(names, add_special_tokens=False)
        return frozenset(s for s, e in zip(names, encoded) if e.ids == [texts[s]])

    @functools.cached_property
    def fast(self):
        """A ``tiktoken`` encoder that gives the library's ids.

        It merges by token id and takes a pre-token found in the vocabulary as
        it stands.  Both agree with the library only if ids rise with the
        merge order and every such pre-token encodes alone; both are checked.
        """
        import regex

        merges = self.library.to_str()
        order = [self.library.token_to_id("".join(m if isinstance(m, list) else m.split(" ")))
                 for m in json.loads(merges)["model"]["merges"]]
        if any(a >= b for a, b in zip(order, order[1:])):
            raise ValueError("the vocabulary's ids don't follow its merge order")
        split = regex.compile(PRE_TOKEN)
        for raw in self.tokens.values():
            text = raw.decode(errors="ignore")
            if text.encode() == raw and text not in self.whole_tokens and split.fullmatch(text):
                raise ValueError(f"{text!r} is a token that its own text doesn't encode to")
        ranks = {raw: i for i, raw in self.tokens.items()}
        return tiktoken.Encoding("own", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=self.specials)


#: How byte-level BPE splits a text before merging: contractions, words, numbers, other signs, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    return Vocabulary(path)


class Codec(NamedTuple):
    """What encoding and decoding need of a vocabulary: the fast encoder and each id's bytes."""

    fast: tiktoken.Encoding
    token_bytes: list[bytes]


@functools.lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    """The codec alone, which takes about half the memory of the whole vocabulary."""
    vocabulary = Vocabulary(path)
    return Codec(vocabulary.fast, vocabulary.token_bytes)
