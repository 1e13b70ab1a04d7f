from serieslake.cli import main

main()
