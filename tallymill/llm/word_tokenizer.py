"""Load a lowercasing BPE tokenizer with an end-of-word suffix from its ``tokenizers`` file."""

import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from tallymill.llm.kernels.lists import (
    to_list_array,
    list_lengths,
    list_sums,
    lengths_to_offsets,
)
from tallymill.llm.kernels.merges import BpeMerger
from tallymill.llm.vocabularies import read_vocabulary

# Pipeline steps that the tokenizer config must declare. None of them operates across whitespace.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT = {"type": "Split", "behavior": "Removed", "invert": True}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
# Visible Latin characters are already in NFC and have the same case and category in all Unicode versions,
# so they are safe to split in Python. Everything else uses the Unicode tables in ``tokenizers``.
_LATIN_PATTERN = r"^[\x{21}-\x{7E}\x{A1}-\x{24F}]+$"


class WordTokenizer:
    """Pre-tokenizes text into words, provides the BPE merge rules, and decodes token ids."""

    def __init__(self, name: str, folder: str | None = None):
        """Load a tokenizer file via ``read_vocabulary``, raising ``ValueError`` for unsupported types."""
        config = json.loads(read_vocabulary(name, folder))
        if not _is_supported(config):
            raise ValueError(
                f"{name} is not a lower-casing byte-pair tokenizer with word ends"
            )
        model = config["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        alphabet = _byte_alphabet()
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self.merger = BpeMerger(
            [vocab[char] for char in alphabet],
            [vocab[char + suffix] for char in alphabet],
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
        )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        self._word = regex.compile(pattern)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split chunks into normalised words and special tokens. Chunks must not contain ASCII whitespace."""
        fast_path_mask = pc.match_substring_regex(chunks, _LATIN_PATTERN)
        for special_token in self.special_ids:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(chunks, special_token)
            )
        words, counts = [], []
        for chunk, use_fast_path in zip(
            chunks.to_numpy(zero_copy_only=False),
            fast_path_mask.to_numpy(zero_copy_only=False),
        ):
            if not use_fast_path:
                chunk_words = self._split_any(chunk)
            elif (lowercased := chunk.lower()).isalpha():
                chunk_words = (lowercased,)
            else:
                chunk_words = self._word.findall(lowercased)
            words += chunk_words
            counts.append(len(chunk_words))
        return to_list_array(pa.array(words, pa.string()), counts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids into space-separated tokens, skipping nulls and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        is_known = np.asarray(tokens.is_valid())
        counts = list_sums(is_known, lengths_to_offsets(list_lengths(id_lists)))
        return pc.binary_join(to_list_array(tokens.drop_null(), counts), " ")

    def _split_any(self, chunk: str) -> list[str]:
        words = []
        for is_special, part in zip(
            itertools.cycle((False, True)), self._special.split(chunk)
        ):
            if is_special:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                ]
        return words


def _is_supported(config: dict) -> bool:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and len(steps) == 2
        and _SPLIT.items() <= steps[0].items()
        and _BYTE_LEVEL.items() <= steps[1].items()
        and config["decoder"] is None
        and bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to code points from 256 up."""
    substitutes = map(chr, itertools.count(256))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]
