"""Errors raised by the library."""


class WrongFormatError(ValueError):
    """An output format other than the supported ones was requested."""


class LedgerFormatError(ValueError):
    """The ledger does not have exactly its two columns."""


class SourceRootError(FileNotFoundError):
    """A source root that should exist is missing, so no date may be marked done."""
