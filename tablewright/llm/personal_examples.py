"""Synthetic labelled English sentences for bootstrapping a PII tagger before real labels exist.

All names, addresses and numbers are randomly generated. PII follows its typical context words and
is mixed with hard negatives such as titles, dates, prices and codes.
"""

import calendar
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.crf import LABELLED_SCHEMA
from tablewright.runtime.frames import local_frame

KINDS = ("name", "address", "birth_date", "id_number", "local_phone", "spelt_email")
# Expansions of each <symbol>. '#' is a digit, '^' an uppercase letter and '~' 2-8 lowercase letters.
PHRASES = {
    "personal": "<introduction> <name>|<introduction> <name>|<residence><address>|<address>|"
    "<birth> <birth_date>|<document> <id_number>|<call><local_phone>|<write><spelt_email>",
    "introduction": "Mr.|Mr|Mrs.|Mrs|Ms.|Ms|Miss|Dr.|Dr|Prof.|Dear|my name is|My name is|Name:|"
    "Surname:|Signed,|Regards,|Sincerely,|Attn:|Patient:",
    "residence": "|lives at |Address: |ship it to |moved to ",
    "birth": "born|born on|was born on|Born:|DOB|DOB:|date of birth:|Date of birth|birthday is",
    "document": "SSN|SSN:|my SSN is|social security number|passport|Passport no.|"
    "passport number is|taxpayer number:",
    "call": "|call |call me on |Phone: |Tel. |mobile: |fax ",
    "write": "|write to |Email: |contact ",
    "name": "^~|^~ ^~|^~ ^~|^~ ^~|^~ ^. ^~|^~ ^~-^~|^~ ^~ ^~|^~ Mc^~|^~ O'^~",
    "address": "<house> ^~ <street>|<house> ^~ ^~ <street>|<house> ^~ <street>, Apt <house>|"
    "<house> ^~ <street>, ^~, ^^ #####",
    "house": "#|##|###|####",
    "street": "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court",
    "birth_date": "<date>",
    "date": "##/##/####|#/#/####|####-##-##|##.##.####|<day> <month> ####|<month> <day>, ####",
    "day": "#|##",
    "month": "|".join(month.name.title() for month in calendar.Month),
    "id_number": "###-##-####|###-##-####|#########|^########|^^#######",
    "local_phone": "(###) ###-####|###-###-####|###.###.####|0## #### ####|0#### ######",
    "spelt_email": "<user> at ~ dot <zone>|<user> [at] ~ [dot] <zone>|<user>(at)~(dot)<zone>|"
    "<user> AT ~ DOT <zone>|<user> [at] ~.<zone>",
    "user": "~|~|~.~|~##",
    "zone": "com|org|net|edu",
    "plain": "<words>|<words>|<words>|<words>.|<words>,|^~ <words>|<words>. ^~|<words>.\n^~|"
    "<words> <look_alike>|<look_alike> <words>|<look_alike>|<look_alike> <look_alike>",
    "words": "<word>|<word> <word>|<word> <word> <word>|<word> <word> <word> <word> <words>",
    "word": "~|~|~|~~|<link>|<link>|<link>",
    "link": "the|of|and|and|or|to|in|is|at|at|on|by|for|a|was|it|my|I",
    "look_alike": "<title>|<title>|<figure>|<figure>|<range>|<code>|<noise>|<event>|<innocent>",
    "event": "<date>|on <date>|<headline> on <date>|was ~ on <date>",
    "range": "###-###|###-###|####-####|<house>-<house>",
    "title": "<headline>|<headline>|<listing>|the ^^^ <headline>|^^ ^^^^^ ^^^ ^^^^^^^|^~: ^~|"
    "^~, ^~ #.#|^^ ^^-^^|~. ^. ^~. ^~. ^~",
    "headline": "^~|^~ ^~|^~ ^~ ^~ <headline>|^~ ^~ ^~ ^~ <headline>",
    "listing": "^~, ^~|^~, ^~, ^~, <listing>",
    "figure": "<house>|<house> ^~ ~|#,###|##.##|$##.##|##%|##:##|######|#########|"
    "############|################|<house>.<house>.<house>.<house>|#.#.#",
    "code": '~@~.<zone>|~.##@~#.~.<zone>|www.~.<zone>/~|~ = "#~##~####~#"|^^-####|~_~(#)|'
    "#^##^^####^|###-#-####-####-#",
    "noise": "~!!|~*** ~$$$|~%%% ~&&&|(~)|[#]|[~]|~ - ~|~; ~?|~...|'~'|~/~|<stutter>",
    "stutter": "at at at at at at at at|At At At At At At|AT ^^^ AT ^^^^ AT|at. at. at. at. at.",
    "innocent": "the name of|name the|a dear ~|order number <figure>|street ~|the road to|"
    "born in ^~|call it|a dot on|published on <date>|Updated: <date>|will miss the|mobile ~",
}
CHOICES = {symbol: phrases.split("|") for symbol, phrases in PHRASES.items()}
SENTENCE_TEMPLATES = (
    "<plain> <personal> <plain>",
    "<plain> <link> <personal> <link> <plain>",
    "<look_alike> <link> <introduction> <name> <link> <look_alike>",
    "<plain> <personal>. ^~ <plain>",
    "<plain> <personal>, <words> <personal>.",
    "<personal>\n<personal>\n<plain>",
    "<plain> <plain> <personal>",
    "<plain> <plain> <plain> <plain>",
    "<plain> <plain> <plain> <plain>",
)
TEMPLATE_TOKEN_PATTERN = re.compile(r"<(\w+)>|(.)", re.DOTALL)


def generate_training_examples(
    spark: SparkSession, count: int = 5000, seed: int = 42
) -> DataFrame:
    """Generate `count` sentences with labelled PII spans as training data for `crf.fit_tagger`."""
    rng = random.Random(seed)
    return local_frame(
        spark, (_generate_sentence(rng) for _ in range(count)), LABELLED_SCHEMA
    )


def _generate_sentence(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    characters, spans = [], []

    def expand_template(template: str) -> None:
        for symbol, character in TEMPLATE_TOKEN_PATTERN.findall(template):
            start = len(characters)
            if symbol:
                expand_template(rng.choice(CHOICES[symbol]))
            elif character == "~":
                characters.extend(
                    rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))
                )
            else:
                alphabets = {"#": string.digits, "^": string.ascii_uppercase}
                characters.append(rng.choice(alphabets.get(character, character)))
            if symbol in KINDS:
                spans.append((symbol, start, len(characters)))

    expand_template(rng.choice(SENTENCE_TEMPLATES))
    return "".join(characters), spans
