"""Readers for the vocabulary files of pretrained tokenizers."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# WordPiece prefixes pieces that continue a word; SentencePiece prefixes pieces that start one.
CONTINUATION_PREFIX = "##"
WORD_START_PREFIX = "▁"


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to the file `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(directory) / name)


def read_merge_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file as a mapping from token to merge rank, which is also the token ID."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def read_word_pieces(path: str) -> list[str]:
    """Read a text file (one piece per line) or a SentencePiece `.model` into WordPiece notation.

    SentencePiece can start a word with any single-character piece, so those are returned in both
    word-initial and continuation form.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    # Import lazily so that operators that do not need sentencepiece can run without it.
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith(WORD_START_PREFIX) or len(piece) == 1:
            pieces.add(piece.removeprefix(WORD_START_PREFIX))
        if not piece.startswith(WORD_START_PREFIX):
            pieces.add(CONTINUATION_PREFIX + piece)
    return sorted(pieces - {""})
