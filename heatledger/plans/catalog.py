"""Registry of all reports, keyed by name."""

import inspect

from heatledger.plans import dashboard, feed, fleet, predictions, series

REPORTS = {
    name: member
    for module in (dashboard, feed, fleet, series, predictions)
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
}
