from feederlake.cli import main

main()
