"""Exceptions that require operator action."""


class SiltworksError(Exception):
    """Base class for errors raised by this library."""


class ConfigurationError(SiltworksError):
    """The settings, control table or deployed specs prevent the job from running."""


class SchemaChangeError(SiltworksError):
    """A previously ingested column was dropped or changed type in the source."""


class MissingTableError(SiltworksError):
    """A table was read before its first write."""


class ConcurrentWriteError(SiltworksError):
    """Another writer modified the table while this write was in progress."""
