WITH ${dump} SELECT ${triple} FROM dump
