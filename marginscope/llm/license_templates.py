"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license phrase of at least two words. A ``verbatim`` template matches only if its words appear consecutively.

    Licenses in the same ``family`` have nearly identical text, so a notice for one resembles all the others.
    """

    label: str
    text: str
    verbatim: bool = False
    family: str | None = None


# The names of common licenses.
NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License", verbatim=True),
    LicenseTemplate("apache", "Apache License", verbatim=True),
    LicenseTemplate("cc-by", "CC BY", verbatim=True),
    LicenseTemplate("mit", "MIT License", verbatim=True),
)

# Titles of the GNU licenses and the six Creative Commons licenses, and the standard notice for each family.
_GNU_TITLES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation"
)
_CC_TITLES = {
    "cc-by": "Creative Commons Attribution",
    "cc-by-sa": "Creative Commons Attribution-ShareAlike",
    "cc-by-nd": "Creative Commons Attribution-NoDerivatives",
    "cc-by-nc": "Creative Commons Attribution-NonCommercial",
    "cc-by-nc-sa": "Creative Commons Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Creative Commons Attribution-NonCommercial-NoDerivatives",
}
_CC_NOTICE = "Licensed under a {} 4.0 International License"

# Characteristic sentences from the published texts and standard notices of common licenses.
NOTICE_TEMPLATES = (
    *(
        LicenseTemplate(label, _GNU_NOTICE.format(title), family="gnu")
        for label, title in _GNU_TITLES.items()
    ),
    *(
        LicenseTemplate(label, title, family="gnu")
        for label, title in _GNU_TITLES.items()
        if label != "gpl"
    ),
    *(
        LicenseTemplate(label, _CC_NOTICE.format(title), family="cc")
        for label, title in _CC_TITLES.items()
    ),
    *(
        LicenseTemplate(label, title, family="cc")
        for label, title in _CC_TITLES.items()
        if label != "cc-by"
    ),
    *(
        LicenseTemplate(label, label.upper(), family="cc")
        for label in _CC_TITLES
        if label != "cc-by"
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = (*NAME_TEMPLATES, *NOTICE_TEMPLATES)
