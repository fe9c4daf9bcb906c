from tradegrid.cli import main

main()
