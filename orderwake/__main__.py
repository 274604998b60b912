"""Entry point for ``python -m orderwake`` and ``spark-submit``."""

from orderwake.cli import main

if __name__ == "__main__":
    main()
