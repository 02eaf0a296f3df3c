"""Entry point for ``python -m aerolag`` and for ``spark-submit``."""

from aerolag.cli import main

if __name__ == "__main__":
    main()
