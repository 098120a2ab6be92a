"""Reference data for the licence scan: normalisation rules, sentence patterns and ordered matching rules."""

# Prefilter: every variant of every known sentence contains a cue, so texts without one skip sentence splitting.
# A cue never spans two words, because any punctuation may separate them, including underscores.
CUES = (
    r"licen[cs]|permission|redistribut|software|rights|domain|commons|apache|gpl"
    r"|(?<![a-z])(mit|bsd|isc|mpl|epl|bsl|cc)(?![a-z])"
)

# (Pattern, replacement) pairs for equivalent spellings, applied in order to a lowercased sentence without punctuation.
NORMALISATION_RULES = (
    (r"licenc", "licens"),
    (r"\b(version |ver |v ?)(?=\d)", ""),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"\b(gnu )?affero general public license\b", "agpl"),
    (r"\b(gnu )?(lesser|library) general public license\b", "lgpl"),
    (r"\b(gnu )?general public license\b", "gpl"),
    (r"\bgnu (?=[al]?gpl\b)", ""),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\bcreative commons attribution\b|\bcreativecommons org licenses by\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(ative)?s\b", "nd"),
    (
        r" as published by the free software foundation( either)?| of the license(?= or)| at your option",
        "",
    ),
)

# Grant wording, which distinguishes a licence notice from a mention of the licence name.
GRANT_PATTERN = r"(under( the terms( and conditions)? of)?|subject to the terms of|governed by|license( identifier)?)( the| an?)?"

# A negated grant does not count as a notice, regardless of the licence it names.
NEGATION_PATTERN = r"\b(not|never|no longer|isn t)( be| been)? (licensed|released|distributed|published|available) under\b"

GNU_VERSIONS = (
    ("AGPL", "3.0"),
    ("LGPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "2.0"),
    ("GPL", "3.0"),
    ("GPL", "2.0"),
)
CC_TERMS = ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY")
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")


def _name_to_pattern(name: str) -> str:
    return name.removesuffix(".0").lower().replace("-", " ").replace(".", r"\.")


# Maps SPDX identifiers to patterns for the licence name in a normalised notice, most specific first.
NAME_PATTERNS = {
    **{
        f"{family}-{version}-{suffix}": f"{_name_to_pattern(f'{family}-{version}')}{suffix_pattern}"
        for family, version in GNU_VERSIONS
        for suffix, suffix_pattern in (
            ("or-later", " or( any)? later"),
            ("only", "(?! or( any)? later)"),
        )
    },
    **{
        f"CC-{terms}-{v}": _name_to_pattern(f"CC-{terms}-{v}")
        for terms in CC_TERMS
        for v in CC_VERSIONS
    },
    **{
        f"CC-{terms}": rf"{_name_to_pattern(f'CC-{terms}')}(?! (nc|sa|nd|\d)\b)"
        for terms in CC_TERMS
    },
    **{family: rf"{family.lower()}(?! \d)" for family in ("AGPL", "LGPL", "GPL")},
    "Apache-2.0": "apache( software)?( license)? 2",
    "MIT": "mit( license|(?= $))",
    "BSD-3-Clause": "(bsd 3 clause|3 clause bsd|new bsd)",
    "BSD-2-Clause": "(bsd 2 clause|2 clause bsd|simplified bsd)",
    "ISC": "isc( license|(?= $))",
    "MPL-2.0": "mpl 2",
    "EPL-2.0": "epl 2",
    "EPL-1.0": "epl 1",
    "BSL-1.0": "(boost software license|bsl 1)",
    "CC0-1.0": "(cc0|creative commons zero)",
    "Unlicense": "unlicense",
}

# Maps sentence ids to the pattern that identifies each licence clause or notice.
SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-condition": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "as-is": "software is provided( by .{1,100})? as is",
    **{
        f"under-{licence}": f"{GRANT_PATTERN} {pattern}"
        for licence, pattern in NAME_PATTERNS.items()
    },
    "public-domain": "(dedicated to|placed in|(?<!unencumbered software )released into|work is in) the public domain",
    "rights-reserved": "all rights reserved",
}

# Each licence as a sequence of sentence ids. A rule consumes the sentences it matches, so longer rules come first.
RULES = (
    (
        "BSD-4-Clause",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"),
    ),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT-0", ("mit-grant", "as-is")),
    ("ISC", ("isc-grant", "as-is")),
    ("Zlib", ("zlib-grant", "zlib-origin")),
    ("Unlicense", ("unlicense-grant",)),
    *((licence, (f"under-{licence}",)) for licence in NAME_PATTERNS),
    ("public-domain", ("public-domain",)),
)

# Licence categories by identifier prefix, ordered from most to least restrictive.
CATEGORIES = (
    ("non-commercial", r"CC-BY-NC"),
    ("no-derivatives", r"CC-BY-ND"),
    ("copyleft", r"[AL]?GPL|MPL|EPL|CC-BY-SA"),
    ("permissive", r"Apache|MIT|BSD|ISC|Zlib|BSL|CC-BY"),
    ("public-domain", r"CC0|Unlicense|public-domain"),
)
