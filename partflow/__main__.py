from partflow.cli import main

main()
