"""User-facing exceptions raised by jobs."""


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


class NoNextGameweekError(ValueError):
    """No season has a gameweek flagged as the next one, so there is nothing to predict."""


class NoTrainingDataError(ValueError):
    """There are no complete examples to fit a model on."""


class StalledSearchError(RuntimeError):
    """The squad search has an unsolved problem on which further iterations cannot make progress."""


class MissingOutputError(FileNotFoundError):
    """The required output of an upstream stage does not exist."""


class ConcurrentCommitError(RuntimeError):
    """Another job committed the same output during this write, so none of this job's changes were committed."""
