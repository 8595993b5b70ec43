"""Templates for common licence notices. Square brackets mark the phrases required for a match."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    label: str
    text: str


# Phrases that identify a licence family, even without a full notice.
FAMILY_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_BSD_TERMS = """[Redistribution and use in source and binary forms], with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code [must retain the above copyright
    notice], this list of conditions and the following disclaimer. Redistributions in binary form [must reproduce
    the above copyright notice], this list of conditions and the following disclaimer in the documentation and/or
    other materials provided with the distribution."""

_GRANT_TEXTS = {
    "mit": """[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software [without restriction], including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    "bsd-2-clause": _BSD_TERMS,
    "bsd-3-clause": f"""{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may
        be used to [endorse or promote products] derived from this software without specific prior written
        permission.""",
    "isc": """[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without
        fee] is hereby granted, [provided that the above copyright notice] and this permission notice appear in all
        copies.""",
    "mpl-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
    "unlicense": "This is [free and unencumbered software] released into the [public domain].",
    "all-rights-reserved": "[All rights reserved].",
}

# Licence names as they appear in one-line notices.
_LICENSE_NAMES = {
    "mit": "MIT License",
    "apache-2.0": "Apache License, Version 2.0",
    "bsd-2-clause": "BSD 2-Clause License",
    "bsd-3-clause": "BSD 3-Clause License",
    "isc": "ISC License",
    "mpl-2.0": "Mozilla Public License 2.0",
    "cc0-1.0": "CC0 1.0",
}

_GNU = {
    "gpl-2.0": ("General", "2"),
    "gpl-3.0": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3.0": ("Lesser General", "3"),
    "agpl-3.0": ("Affero General", "3"),
}

_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _build_standard_templates() -> tuple[Template, ...]:
    texts = [
        *_GRANT_TEXTS.items(),
        *(
            (label, f"Licensed under the [{name}]")
            for label, name in _LICENSE_NAMES.items()
        ),
    ]
    for label, (family, version) in _GNU.items():
        header = f"""free software: you can redistribute it and/or modify it under the terms of the [GNU {family}
            Public License] as published by the Free Software Foundation, either [version {version}] of the License"""
        texts += [
            (label, header),
            (
                label,
                f"Licensed under the [GNU {family} Public License, version {version}]",
            ),
        ]
    for code, terms in _CREATIVE_COMMONS.items():
        full_notice = f"This work is licensed under a [Creative Commons {terms} 4.0] International License"
        texts += [
            (f"{code}-4.0", full_notice),
            (f"{code}-4.0", f"Licensed under [{code} 4.0]"),
        ]
    spdx_ids = dict.fromkeys(
        label for label, _ in texts if label != "all-rights-reserved"
    )
    texts += [(label, f"[SPDX-License-Identifier: {label}]") for label in spdx_ids]
    return tuple(Template(label, text) for label, text in texts)


TEMPLATES = _build_standard_templates()
