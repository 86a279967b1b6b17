"""Synthetic texts that cover edge cases in tokenisation and character handling."""

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "two words",
    "two words",
    "It's   they'll  'RE we've 'd\n\n  x  ",
    "ÉCOLE Straße ǅ İ K ſ e\u0301 日本語のテキスト 😀👩‍👩‍👧 ٣٤٥",
    "no\u00a0break\u2028line\x1cfile\x85next\x0bvertical\x00nul\ufeff",
    "<|endoftext|> 12345 3.14 a-b_c ##x ...!!!",
    "a" * 5000,
    " " * 3000 + "end",
    "a very long text, going on and on. " * 20_000,
]
