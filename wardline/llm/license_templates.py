"""Default license names and standard notices used by the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text to match, with its required key phrases and the score given to an exact match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]
    confidence: float = 1.0


def phrase(label: str, text: str, confidence: float = 0.75) -> Template:
    """Create a template that must match word for word."""
    return Template(label, text, (text,), confidence)


# License family names. A name alone may be only a mention, so it has lower confidence than a notice.
FAMILY_NAMES = (
    phrase("gpl", "GNU General Public License", 0.5),
    phrase("apache", "Apache License", 0.5),
    phrase("cc-by", "CC BY", 0.5),
    phrase("mit", "MIT License", 0.5),
)

# Short names of specific licenses, and the opening sentences of their official notices.
NOTICES = (
    phrase("all-rights-reserved", "All rights reserved"),
    phrase("cc-by-nc", "CC BY-NC"),
    phrase("cc-by-nd", "CC BY-ND"),
    phrase("cc-by-sa", "CC BY-SA"),
    phrase("cc0", "CC0 1.0"),
    phrase("agpl", "GNU Affero General Public License"),
    phrase("lgpl", "GNU Lesser General Public License"),
    phrase("gfdl", "GNU Free Documentation License"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    Template(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("General Public", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("General Public", "version 3"),
    ),
    *(
        Template(
            f"gpl-{version}.0",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            f"by the Free Software Foundation, either version {version} of the License",
            ("GNU General Public", f"version {version}"),
        )
        for version in (2, 3)
    ),
    Template(
        "cc-by-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)

TEMPLATES = (*FAMILY_NAMES, *NOTICES)
