"""Phrases and notice templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice. Within a ``family`` of similar licenses, only the best match is kept."""

    label: str
    text: str
    family: str | None = None


# License names detected by exact phrase match, mapped to their labels.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the {} "
    "as published by the Free Software Foundation"
)

# License names and the opening words of their standard notices.
LICENSE_TEMPLATES = (
    *(LicenseTemplate(label, name, "gnu") for label, name in _GNU_NAMES.items()),
    *(
        LicenseTemplate(label, _GNU_NOTICE.format(name), "gnu")
        for label, name in _GNU_NAMES.items()
    ),
    LicenseTemplate("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); '
        "you may not use this file except in compliance with the License",
    ),
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy "
        "of this software and associated documentation files",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
    ),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
