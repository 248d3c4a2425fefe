"""Common license notices as (label, template) pairs. See ``licenses`` for the template syntax."""

# Phrases that suggest a license family wherever they appear in a text.
KEY_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

_LICENSED_UNDER = """<<var;name="verb";match="licensed|released|distributed|published|available">> under
    <<beginOptional>>the terms of<<endOptional>> <<var;name="article";match="the|a|an|">>"""
_LICENSE = '<<var;name="spelling";match="license|licence">>'


def _build_gnu_template(variant: str, version: str) -> str:
    return f"""GNU {variant} General Public {_LICENSE}
        <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
        <<beginOptional>>either<<endOptional>> <<var;name="version";match="version {version}|v{version}">>
        <<beginOptional>>of the License, or (at your option) any later version<<endOptional>>"""


def _build_creative_commons_template(abbrev: str, full_name: str) -> str:
    return f"""{_LICENSED_UNDER} <<var;name="terms";match="CC BY-{abbrev}|Creative Commons Attribution-{full_name}">>
        <<var;name="version";match="1.0|2.0|2.5|3.0|4.0">>
        <<beginOptional>><<var;name="port";match=".{{0,2}}">> {_LICENSE}<<endOptional>>"""


# Notices and grants that identify a specific license.
NOTICES = (
    (
        "apache-2.0",
        f"""{_LICENSED_UNDER} Apache {_LICENSE}, <<beginOptional>>Version<<endOptional>> 2.0 <<beginOptional>>(the "License");
        you may not use this file except in compliance with the License.<<endOptional>>""",
    ),
    ("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="work";match=".{1,12}">> to deal in the <<var;name="work";match="Software|Materials">>
        without restriction""",
    ),
    (
        "bsd",
        """Redistribution and use <<beginOptional>>of <<var;name="work";match=".{1,8}">><<endOptional>>
        in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies""",
    ),
    (
        "mpl-2.0",
        f'Mozilla Public {_LICENSE}, <<var;name="version";match="v.|version|">> 2.0',
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("gpl-2.0", _build_gnu_template("", "2")),
    ("gpl-3.0", _build_gnu_template("", "3")),
    ("lgpl-2.1", _build_gnu_template("Lesser", "2.1")),
    ("lgpl-3.0", _build_gnu_template("Lesser", "3")),
    ("agpl-3.0", _build_gnu_template("Affero", "3")),
    (
        "cc0",
        f"{_LICENSED_UNDER} <<beginOptional>>Creative Commons<<endOptional>> CC0 <<beginOptional>>1.0<<endOptional>>",
    ),
    ("cc-attribution", _build_creative_commons_template("", "")),
    ("cc-by-sa", _build_creative_commons_template("SA", "ShareAlike")),
    ("cc-by-nd", _build_creative_commons_template("ND", "NoDerivatives")),
    ("cc-by-nc", _build_creative_commons_template("NC", "NonCommercial")),
    (
        "cc-by-nc-sa",
        _build_creative_commons_template("NC-SA", "NonCommercial-ShareAlike"),
    ),
    (
        "cc-by-nc-nd",
        _build_creative_commons_template("NC-ND", "NonCommercial-NoDerivatives"),
    ),
    (
        "copyright",
        'Copyright <<var;name="year and holder";match=".{1,12}">> All rights reserved',
    ),
)

TEMPLATES = KEY_PHRASES + NOTICES
