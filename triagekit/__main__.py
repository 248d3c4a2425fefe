"""Entry point for ``python -m triagekit`` and ``spark-submit``."""

from triagekit.cli import main

if __name__ == "__main__":
    main()
