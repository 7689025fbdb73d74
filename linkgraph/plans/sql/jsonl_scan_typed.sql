SELECT * FROM linktarget
