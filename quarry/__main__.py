"""``python -m quarry <command>``: see :mod:`quarry.cli`."""

from quarry.cli import main

main()
