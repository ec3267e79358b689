${dump}, graph AS (FROM dump), ${evidence}
